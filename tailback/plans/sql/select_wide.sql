WITH $timed, $scored
SELECT source_name, * EXCLUDE (xd_seg_id, source_name, landed_at) FROM scored
