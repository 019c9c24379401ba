WITH every_delivery AS (WITH $timed, $latest FROM latest),
timed AS (FROM every_delivery), $scored, $bounded
SELECT * EXCLUDE (xd_seg_id, source_name, landed_at) FROM bounded
UNION ALL
FROM wide_facts ANTI JOIN bounded USING (id)
