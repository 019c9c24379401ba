WITH $timed, $latest
SELECT id, start_date_utc, end_date_utc, max_duration_minutes, max_length_miles, xd_seg_id,
    source_name, landed_at, first_landed_at, rows_seen
FROM latest
JOIN (
    SELECT id, min(landed_at) AS first_landed_at, count(*) AS rows_seen FROM occurrences GROUP BY id
) USING (id)
