-- The count and impact tables of "hourly", side by side.
SELECT
    date_et,
    hour,
    (count(*) FILTER (cell != 0))::INT AS count,
    (sum(count(*) FILTER (cell != 0)) OVER (PARTITION BY date_et))::INT AS total_count,
    sum(coalesce(cell, 0)) AS impact_factor,
    sum(sum(coalesce(cell, 0))) OVER (PARTITION BY date_et) AS total_impact_factor
FROM hourly
WHERE date_et IS NOT NULL
GROUP BY date_et, hour
