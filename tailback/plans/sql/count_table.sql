WITH $timed, $scored, facts AS (FROM scored), $hourly, $summary
SELECT date_et, total_count, hour, count FROM summary
