WITH facts AS (FROM wide_facts), $hourly, $summary
SELECT date_et, total_impact_factor, hour, impact_factor FROM summary
