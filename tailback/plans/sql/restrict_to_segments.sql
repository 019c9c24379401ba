WITH $current_map, $map_rows
FROM occurrences
WHERE xd_seg_id IN (
    SELECT xd_seg_id
    FROM map_rows
    WHERE nlfid = 'RT000001' AND station_direction = 'Downstation'
        AND (ctl_beg BETWEEN 28.92 AND 35.3 OR ctl_end BETWEEN 28.92 AND 35.3)
        AND map_version = (SELECT max(map_version) FROM current_map))
