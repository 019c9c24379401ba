WITH facts AS (FROM wide_facts WHERE start_date_et IS NOT NULL AND direction IS NOT NULL), $hourly,
weekdays AS (
    SELECT isodow(day)::INT AS iso_weekday, count(*)::INT AS calendar_days
    FROM (SELECT unnest(generate_series(min(date_et), max(date_et), INTERVAL 1 DAY)) AS day
        FROM hourly)
    GROUP BY ALL
)
SELECT direction, iso_weekday, hour, calendar_days,
    coalesce(sum(cell), 0) / calendar_days AS mean_impact,
    count(DISTINCT date_et) FILTER (cell != 0) / calendar_days AS congested_share
FROM hourly JOIN weekdays ON iso_weekday = isodow(date_et)
GROUP BY direction, iso_weekday, hour, calendar_days
