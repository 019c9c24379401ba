WITH $timed, $scored
SELECT * EXCLUDE (xd_seg_id, source_name, landed_at) FROM scored
