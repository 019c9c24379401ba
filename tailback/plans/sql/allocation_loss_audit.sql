WITH summed AS (
    SELECT *, coalesce(list_sum([*COLUMNS('^h\d+')]), 0) AS allocated
    FROM wide_facts
    WHERE start_date_et IS NOT NULL
)
SELECT
    date_trunc('month', start_date_et)::DATE AS month_start,
    CASE WHEN total_impact_factor IS NULL OR end_date_et IS NULL
              OR start_date_utc IS NULL OR end_date_utc IS NULL THEN 'incomplete'
         WHEN abs(allocated - total_impact_factor) <= 0.005 THEN 'exact'
         WHEN start_date_et::DATE != end_date_et::DATE THEN 'other_day'
         WHEN end_date_et - start_date_et != end_date_utc - start_date_utc THEN 'clock_change'
         ELSE 'minutes' END AS cause,
    count(*) AS fact_rows,
    coalesce(sum(total_impact_factor), 0) AS scored_impact,
    sum(allocated) AS allocated_impact
FROM summed
GROUP BY ALL
