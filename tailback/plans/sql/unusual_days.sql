WITH $located,
daily AS (
    SELECT to_intersection_name, direction, start_date_et::DATE AS date_et,
        round(sum(total_impact_factor), 2) AS impact_factor
    FROM located
    WHERE total_impact_factor > 0 AND start_date_et IS NOT NULL
    GROUP BY ALL
), usual AS (
    SELECT to_intersection_name, direction, median(impact_factor) AS median_impact,
        mad(impact_factor) AS median_deviation
    FROM daily
    GROUP BY ALL
    HAVING count(*) >= 10
)
FROM daily JOIN usual USING (to_intersection_name, direction)
WHERE impact_factor - (median_impact + 5 * median_deviation) > 0.001
