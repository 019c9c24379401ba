WITH $timed, $scored, $map_rows, $corridor_rows,
facts AS (
    FROM scored JOIN (SELECT DISTINCT corridor_id, xd_seg_id FROM corridor_rows) USING (xd_seg_id)
), $hourly
SELECT
    corridor_id,
    date_et,
    hour,
    (count(*) FILTER (cell != 0))::INT AS count,
    (sum(count(*) FILTER (cell != 0)) OVER whole_day)::INT AS total_count,
    sum(coalesce(cell, 0)) AS impact_factor,
    sum(sum(coalesce(cell, 0))) OVER whole_day AS total_impact_factor
FROM hourly
WHERE date_et IS NOT NULL
GROUP BY corridor_id, date_et, hour
WINDOW whole_day AS (PARTITION BY corridor_id, date_et)
