WITH calendar AS (
    SELECT unnest(generate_series(DATE '2023-01-01', DATE '2024-12-31', INTERVAL 1 DAY))::DATE
        AS as_of
)
SELECT as_of, map_version, count(DISTINCT xd_seg_id) AS segments,
    map_version = max(map_version) OVER (PARTITION BY as_of) AS is_current
FROM calendar JOIN segment_map ON start_date <= as_of AND coalesce(end_date >= as_of, true)
WHERE map_version IS NOT NULL
GROUP BY as_of, map_version
