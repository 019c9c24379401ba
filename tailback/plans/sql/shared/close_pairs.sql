-- Ordered pairs of "latest" rows that overlap in time within a quarter mile of each other.
WITH placed AS (
    SELECT id, direction, start_date_utc AS began, end_date_utc AS ended,
        radians(to_point_lat) AS lat, radians(to_point_lon) AS lon
    FROM latest
    WHERE start_date_utc <= end_date_utc AND abs(to_point_lat) <= 90 AND abs(to_point_lon) <= 180
        AND NOT (to_point_lat = 0 AND to_point_lon = 0)
)
SELECT a.id, a.began, a.ended, b.id AS other_id, b.began AS other_began, b.ended AS other_ended
FROM placed a
JOIN placed b ON a.direction = b.direction AND a.began <= b.ended AND b.began <= a.ended
WHERE a.id != b.id AND 0.25 >= 2 * 3958.8 * asin(least(1, sqrt(
    sin((a.lat - b.lat) / 2) ^ 2 + cos(a.lat) * cos(b.lat) * sin((a.lon - b.lon) / 2) ^ 2)))
