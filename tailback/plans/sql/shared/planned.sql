-- Every "windowed" request with its status, its map version and its "corridor_rows".
WITH versioned AS (
    SELECT *, (
        SELECT max(map_version) FROM segment_map
        WHERE start_date <= run_date AND coalesce(end_date >= run_date, true)) AS map_version
    FROM windowed
), lists AS (
    SELECT corridor_id, map_version, list(xd_seg_id ORDER BY xd_seg_id) AS ids
    FROM corridor_rows
    GROUP BY ALL
)
SELECT
    request_id,
    CASE WHEN coalesce(run_mode, '') NOT IN ('weekly', 'manual') THEN 'bad_mode'
         WHEN window_start IS NULL THEN 'bad_dates'
         WHEN nlfid IS NULL THEN 'no_corridor'
         WHEN map_version IS NULL THEN 'no_version'
         WHEN ids IS NULL THEN 'no_segments'
         ELSE 'ok' END AS status,
    window_start,
    window_end,
    if(status = 'ok', map_version, NULL) AS map_version,
    if(status = 'ok', ids, NULL) AS segment_ids
FROM versioned
LEFT JOIN corridors USING (corridor_id)
LEFT JOIN lists USING (corridor_id, map_version)
