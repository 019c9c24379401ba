WITH $timed
SELECT id, start_date_utc, end_date_utc FROM timed
