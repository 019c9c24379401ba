WITH $current_map
SELECT nlfid, station_direction, map_version, count(DISTINCT xd_seg_id) AS segments
FROM current_map
GROUP BY ALL
