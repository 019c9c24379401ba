WITH $timed
SELECT id, start_date_utc, end_date_utc, start_date_et, end_date_et FROM timed
