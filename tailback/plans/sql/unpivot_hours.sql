WITH facts AS (FROM wide_facts), $hourly, $summary
SELECT date_et, hour, impact_factor FROM summary
