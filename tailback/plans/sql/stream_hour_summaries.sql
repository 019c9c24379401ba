WITH $timed, $scored, facts AS (FROM scored), $hourly, $summary
FROM summary
