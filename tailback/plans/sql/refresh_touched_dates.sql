WITH $timed, $scored, facts AS (FROM wide_facts UNION ALL BY NAME FROM scored), $hourly, $summary
FROM summary
WHERE date_et IN (SELECT start_date_et::DATE FROM scored WHERE landed_at >= '2024-12-01')
