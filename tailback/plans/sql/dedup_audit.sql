WITH $timed,
marked AS (
    SELECT *, EXISTS (
        FROM occurrences o WHERE o.id = timed.id AND o.landed_at < timed.landed_at) AS repeated
    FROM timed
)
SELECT
    source_name,
    count(*) AS rows_in,
    count(*) FILTER (flagged) AS rows_removed,
    count(*) FILTER (NOT flagged) AS rows_kept,
    coalesce(sum(total_impact_factor) FILTER (flagged), 0) AS impact_removed,
    count(*) FILTER (repeated AND NOT flagged) AS repeats_kept
FROM marked
GROUP BY source_name
