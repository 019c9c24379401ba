WITH $located,
monthly AS (
    SELECT date_trunc('month', start_date_et)::DATE AS month_start, to_intersection_name, direction,
        count(*) AS fact_rows, round(coalesce(sum(total_impact_factor), 0), 2) AS impact_factor
    FROM located
    WHERE start_date_et IS NOT NULL
    GROUP BY ALL
), ranked AS (
    SELECT *, (row_number() OVER (
        PARTITION BY month_start ORDER BY impact_factor DESC, to_intersection_name, direction))::INT
        AS impact_rank
    FROM monthly
)
SELECT a.month_start, a.impact_rank, a.to_intersection_name, a.direction, a.fact_rows,
    a.impact_factor, b.impact_rank AS previous_rank
FROM ranked a
LEFT JOIN ranked b ON b.month_start + INTERVAL 1 MONTH = a.month_start
    AND b.to_intersection_name = a.to_intersection_name AND b.direction = a.direction
WHERE a.impact_rank <= 10
