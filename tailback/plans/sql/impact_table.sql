WITH $timed, $scored, facts AS (FROM scored), $hourly, $summary
SELECT date_et, total_impact_factor, hour, impact_factor FROM summary
