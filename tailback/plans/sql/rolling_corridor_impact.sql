WITH $timed, $map_rows, $corridor_rows, $traffic,
calendar AS (
    SELECT corridor_id,
        unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS date_et
    FROM (
        SELECT corridor_id, min(date_et) AS first_day, max(date_et) AS last_day
        FROM traffic
        GROUP BY corridor_id)
), series AS (
    SELECT corridor_id, date_et, coalesce(sum(total_impact_factor), 0) AS impact_factor
    FROM calendar LEFT JOIN traffic USING (corridor_id, date_et)
    GROUP BY ALL
)
SELECT *,
    if(count(*) OVER one_week = 7, avg(impact_factor) OVER one_week, NULL) AS mean_7d,
    if(count(*) OVER four_weeks = 28, avg(impact_factor) OVER four_weeks, NULL) AS mean_28d
FROM series
WINDOW one_week AS (PARTITION BY corridor_id ORDER BY date_et ROWS 6 PRECEDING),
    four_weeks AS (PARTITION BY corridor_id ORDER BY date_et ROWS 27 PRECEDING)
