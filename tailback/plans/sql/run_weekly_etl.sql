WITH $timed, $scored, $bounded, $map_rows, $corridor_rows
SELECT * EXCLUDE (xd_seg_id, source_name, landed_at)
FROM bounded
WHERE start_date_et::DATE BETWEEN '2024-03-09' AND '2024-03-15' AND xd_seg_id IN (
    SELECT xd_seg_id
    FROM corridor_rows
    WHERE map_version = (
        SELECT max(map_version) FROM segment_map
        WHERE start_date <= '2024-03-18' AND coalesce(end_date >= '2024-03-18', true)))
