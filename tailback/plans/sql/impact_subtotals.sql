SELECT
    grouping(month_start, direction, start_hour_et)::INT AS summed_over,
    month_start,
    direction,
    start_hour_et,
    count(*) AS fact_rows,
    count(DISTINCT id) AS distinct_ids,
    coalesce(sum(total_impact_factor), 0) AS impact_factor,
    avg(max_duration_minutes) AS mean_minutes,
    max(max_length_miles) AS longest_queue_miles
FROM (SELECT *, date_trunc('month', start_date_et)::DATE AS month_start FROM wide_facts)
GROUP BY CUBE (month_start, direction, start_hour_et)
HAVING count(*) > 0
