WITH $timed
SELECT id, source_name, list_filter([
    if(coalesce(id, '') = '', 'no_id', NULL),
    if(start_date_utc IS NULL OR end_date_utc IS NULL, 'bad_time', NULL),
    if(end_date_utc < start_date_utc, 'reversed', NULL),
    if(max_duration_minutes >= 0, NULL, 'bad_minutes'),
    if(abs(max_duration_minutes::BIGINT * 60 - epoch(end_date_utc - start_date_utc)) > 60,
       'minutes_mismatch', NULL),
    if(max_length_miles >= 0, NULL, 'bad_length'),
    if(direction IN ('Northbound', 'Southbound', 'Eastbound', 'Westbound'), NULL, 'bad_direction'),
    if(abs(from_point_lat) <= 90 AND abs(from_point_lon) <= 180
       AND abs(to_point_lat) <= 90 AND abs(to_point_lon) <= 180
       AND (from_point_lat != 0 OR from_point_lon != 0)
           AND (to_point_lat != 0 OR to_point_lon != 0),
       NULL, 'bad_point'),
    if(known, NULL, 'unknown_segment')
], lambda fault: fault IS NOT NULL) AS faults
FROM timed LEFT JOIN (SELECT DISTINCT xd_seg_id, true AS known FROM segment_map) USING (xd_seg_id)
WHERE len(faults) > 0
