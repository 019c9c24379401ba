WITH $timed, $map_rows, numbered AS (SELECT *, row_number() OVER () AS row_no FROM timed)
SELECT id, source_name, o.xd_seg_id, date_et, map_version, nlfid, station_direction, ctl_beg,
    ctl_end
FROM numbered o
LEFT JOIN map_rows m
    ON m.xd_seg_id = o.xd_seg_id
        AND date_et BETWEEN m.start_date AND coalesce(m.end_date, 'infinity')
QUALIFY 1 = row_number() OVER (
    PARTITION BY row_no ORDER BY map_version DESC, nlfid, station_direction, ctl_beg, ctl_end)
