WITH $located,
daily AS (
    SELECT to_intersection_name, direction, start_date_et::DATE AS day,
        coalesce(sum(total_impact_factor), 0) AS impact
    FROM located
    WHERE isodow(start_date_et) <= 5
    GROUP BY ALL
), marked AS (
    SELECT *, lag(day) OVER (PARTITION BY to_intersection_name, direction ORDER BY day)
        IS DISTINCT FROM day - if(isodow(day) = 1, 3, 1) AS opens
    FROM daily
), numbered AS (
    SELECT *,
        sum(opens::INT) OVER (PARTITION BY to_intersection_name, direction ORDER BY day) AS run
    FROM marked
)
SELECT to_intersection_name, direction, min(day) AS first_day, max(day) AS last_day,
    count(*)::INT AS working_days, sum(impact) AS impact_factor
FROM numbered
GROUP BY to_intersection_name, direction, run
HAVING count(*) >= 2
