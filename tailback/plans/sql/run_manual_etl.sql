WITH $timed, $scored, $bounded, $map_rows,
segments AS (
    SELECT xd_seg_id
    FROM map_rows
    WHERE nlfid = 'RT000001' AND station_direction = 'Downstation'
        AND (ctl_beg BETWEEN 28.92 AND 35.3 OR ctl_end BETWEEN 28.92 AND 35.3)
        AND map_version = (
            SELECT max(map_version) FROM segment_map
            WHERE start_date <= '2024-06-03' AND coalesce(end_date >= '2024-06-03', true))
), facts AS (
    FROM wide_facts
    UNION ALL BY NAME
    FROM bounded
    WHERE xd_seg_id IN (FROM segments) AND start_date_et::DATE BETWEEN '2024-03-01' AND '2024-05-31'
), $hourly, $summary
FROM summary
