WITH touched AS (
    SELECT *,
        unnest(generate_series(date_trunc('hour', start_date_utc), end_date_utc, INTERVAL 1 HOUR))
        AS hour_start_utc
    FROM wide_facts
    WHERE total_impact_factor IS NOT NULL AND start_date_utc <= end_date_utc
), shares AS (
    SELECT *,
        timezone('America/New_York', timezone('UTC', hour_start_utc)) AS wall_clock,
        if(start_date_utc = end_date_utc, 1,
           epoch(least(end_date_utc, hour_start_utc + INTERVAL 1 HOUR)
                 - greatest(start_date_utc, hour_start_utc))
           / epoch(end_date_utc - start_date_utc)) AS share
    FROM touched
)
SELECT hour_start_utc, wall_clock::DATE AS date_et, hour(wall_clock)::INT AS hour,
    count(*) AS count,
    sum(total_impact_factor * share) AS impact_factor
FROM shares
WHERE share > 0
GROUP BY ALL
