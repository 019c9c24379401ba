WITH $map_rows, $corridor_rows
FROM corridor_rows
WHERE map_version = (
    SELECT max(map_version) FROM segment_map
    WHERE start_date <= '2024-06-03' AND coalesce(end_date >= '2024-06-03', true))
