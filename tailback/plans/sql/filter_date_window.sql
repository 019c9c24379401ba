WITH $timed
FROM occurrences
WHERE start_date IN (SELECT start_date FROM timed
    WHERE date_et BETWEEN '2024-03-01' AND '2024-05-31')
