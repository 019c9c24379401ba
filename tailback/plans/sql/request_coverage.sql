WITH $windowed,
calendar AS (
    SELECT corridor_id, unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS day
    FROM (
        SELECT corridor_id, min(window_start) AS first_day, max(window_end) AS last_day
        FROM windowed
        GROUP BY corridor_id)
), days AS (
    SELECT c.corridor_id, day, count(request_id) AS requests,
        CASE count(request_id) WHEN 0 THEN 'gap' WHEN 1 THEN 'once' ELSE 'overlap' END AS kind
    FROM calendar c
    LEFT JOIN windowed w
        ON w.corridor_id = c.corridor_id AND day BETWEEN window_start AND window_end
    GROUP BY c.corridor_id, day
)
SELECT corridor_id, min(day) AS first_day, max(day) AS last_day, kind, max(requests) AS max_requests
FROM (
    SELECT *, day - (row_number() OVER (PARTITION BY corridor_id, kind ORDER BY day))::INT AS run
    FROM days)
GROUP BY corridor_id, kind, run
