WITH facts AS (
    SELECT *, EXISTS (
        FROM occurrence_labels l WHERE l.label = 'No' AND l.id IS NOT DISTINCT FROM wide_facts.id
    ) AS flagged
    FROM wide_facts
), $hourly
SELECT
    date_et,
    hour,
    (count(*) FILTER (cell != 0))::INT AS count_before,
    (count(*) FILTER (cell != 0 AND NOT flagged))::INT AS count_after,
    coalesce(sum(cell), 0) AS impact_before,
    coalesce(sum(cell) FILTER (NOT flagged), 0) AS impact_after
FROM hourly
WHERE date_et IS NOT NULL
GROUP BY date_et, hour
HAVING bool_or(flagged)
