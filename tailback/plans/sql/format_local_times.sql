WITH $timed
SELECT id, start_date_utc, end_date_utc,
    start_date_et || printf('%+03d:00', date_sub('hour', start_date_utc, start_date_et))
        AS start_date_et,
    end_date_et || printf('%+03d:00', date_sub('hour', end_date_utc, end_date_et)) AS end_date_et
FROM timed
