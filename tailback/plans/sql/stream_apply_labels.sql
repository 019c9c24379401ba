WITH $timed
SELECT
    date_et,
    count(*) FILTER (NOT flagged) AS rows_kept,
    count(*) FILTER (flagged) AS rows_withdrawn,
    coalesce(sum(total_impact_factor) FILTER (NOT flagged), 0) AS impact_kept
FROM timed
WHERE date_et IS NOT NULL
GROUP BY date_et
