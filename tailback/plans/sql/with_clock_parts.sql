WITH $timed
SELECT id, start_date_utc, end_date_utc, start_date_et, end_date_et,
    hour(start_date_et)::INT AS start_hour_et, minute(start_date_et)::INT AS start_minute_et,
    hour(end_date_et)::INT AS end_hour_et, minute(end_date_et)::INT AS end_minute_et
FROM timed
