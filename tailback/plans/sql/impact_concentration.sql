WITH $located,
impacts AS (
    SELECT to_intersection_name, direction, round(sum(total_impact_factor), 2) AS impact_factor
    FROM located
    WHERE total_impact_factor > 0
    GROUP BY ALL
)
SELECT *,
    row_number() OVER worst_first AS impact_rank,
    impact_factor / nullif(sum(impact_factor) OVER (), 0) AS impact_share,
    sum(impact_factor) OVER worst_first / nullif(sum(impact_factor) OVER (), 0) AS cumulative_share
FROM impacts
WINDOW worst_first AS (ORDER BY impact_factor DESC, to_intersection_name, direction)
