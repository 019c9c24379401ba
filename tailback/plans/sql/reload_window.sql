WITH $timed, $scored,
both_states AS (
    SELECT start_date_et::DATE AS date_et, total_impact_factor, true AS was_there,
        date_et NOT BETWEEN '2024-01-03' AND '2024-05-31' AS is_there
    FROM wide_facts
    UNION ALL
    SELECT start_date_et::DATE AS date_et, total_impact_factor, false, true
    FROM scored
    WHERE date_et BETWEEN '2024-01-03' AND '2024-05-31'
)
SELECT
    date_et,
    count(*) FILTER (was_there) AS rows_before,
    count(*) FILTER (is_there) AS rows_after,
    coalesce(sum(total_impact_factor) FILTER (is_there), 0) AS impact_after
FROM both_states
WHERE date_et IS NOT NULL
GROUP BY date_et
