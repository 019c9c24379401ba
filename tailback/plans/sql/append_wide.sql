WITH $timed, $scored, $bounded
FROM wide_facts
UNION ALL
SELECT * EXCLUDE (xd_seg_id, source_name, landed_at) FROM bounded
