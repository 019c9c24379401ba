WITH facts AS (FROM wide_facts), $hourly, $summary
SELECT date_et, total_count, hour, count FROM summary
