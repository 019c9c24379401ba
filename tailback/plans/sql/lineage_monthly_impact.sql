WITH $timed, $map_rows, $crossings, $lineages
SELECT
    coalesce(lineage_id, xd_seg_id) AS lineage_id,
    date_trunc('month', date_et)::DATE AS month_start,
    count(DISTINCT xd_seg_id) AS segments,
    count(*) AS queues,
    coalesce(sum(total_impact_factor), 0) AS impact_factor
FROM timed LEFT JOIN lineages USING (xd_seg_id)
WHERE NOT flagged AND xd_seg_id IS NOT NULL AND date_et IS NOT NULL
GROUP BY ALL
