WITH $located, facts AS (FROM located WHERE isodow(start_date_et) <= 5), $hourly,
periods AS (
    SELECT to_intersection_name, direction, first_hour, sum(cell) AS impact
    FROM (SELECT *, (hour + unnest([24, 23, 22])) % 24 AS first_hour FROM hourly)
    WHERE cell > 0
    GROUP BY ALL
), chosen AS (
    SELECT *, sum(impact) OVER (PARTITION BY to_intersection_name, direction) / 3 AS whole_day
    FROM periods
    QUALIFY 1 = row_number() OVER (
        PARTITION BY to_intersection_name, direction ORDER BY round(impact, 2) DESC, first_hour)
)
SELECT to_intersection_name, direction, if(round(impact, 2) = 0, 0, first_hour) AS first_hour,
    round(impact, 2) AS peak_impact,
    if(round(impact, 2) = 0 AND first_hour != 0, 0, impact) / whole_day AS peak_share
FROM chosen
