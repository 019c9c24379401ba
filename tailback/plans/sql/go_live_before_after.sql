WITH $timed, $map_rows, $corridor_rows, $traffic,
sided AS (
    SELECT corridor_id, total_impact_factor,
        date_et BETWEEN go_live_date - 56 AND go_live_date - 1 AS is_before,
        date_et BETWEEN go_live_date AND go_live_date + 55 AS is_after
    FROM corridors LEFT JOIN traffic USING (corridor_id)
    WHERE go_live_date IS NOT NULL
)
SELECT
    corridor_id,
    count(*) FILTER (is_before) AS rows_before,
    count(*) FILTER (is_after) AS rows_after,
    coalesce(sum(total_impact_factor) FILTER (is_before), 0) AS impact_before,
    coalesce(sum(total_impact_factor) FILTER (is_after), 0) AS impact_after,
    if(impact_before > 0.005, impact_after / impact_before, NULL) AS impact_ratio
FROM sided
GROUP BY corridor_id
