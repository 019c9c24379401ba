WITH $timed, $scored
SELECT source_name, * EXCLUDE (xd_seg_id, source_name, landed_at) REPLACE (
    nullif(id, '') AS id,
    nullif(from_intersection_name, '') AS from_intersection_name,
    nullif(to_intersection_name, '') AS to_intersection_name,
    nullif(direction, '') AS direction,
    start_date_utc::VARCHAR AS start_date_utc,
    end_date_utc::VARCHAR AS end_date_utc,
    start_date_et || printf('%+03d:00', date_sub('hour', start_date_utc, start_date_et))
        AS start_date_et,
    end_date_et || printf('%+03d:00', date_sub('hour', end_date_utc, end_date_et)) AS end_date_et)
FROM scored
