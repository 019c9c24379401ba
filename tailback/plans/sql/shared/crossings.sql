-- Overlapping spans of "map_rows" in consecutive versions, measured in thousandths of a mile.
WITH spans AS (
    SELECT nlfid, station_direction, map_version, xd_seg_id,
        min(least(beg_tick, end_tick)) AS lo, max(greatest(beg_tick, end_tick)) AS hi,
        dense_rank() OVER (ORDER BY map_version) AS edition
    FROM map_rows
    WHERE COLUMNS(* EXCLUDE (start_date, end_date)) IS NOT NULL
    GROUP BY nlfid, station_direction, map_version, xd_seg_id
)
SELECT nlfid, station_direction, a.map_version AS old_version, a.xd_seg_id AS old_seg_id,
    b.map_version AS new_version, b.xd_seg_id AS new_seg_id,
    least(a.hi, b.hi) - greatest(a.lo, b.lo) AS common,
    a.hi - a.lo AS old_length, b.hi - b.lo AS new_length
FROM spans a JOIN spans b USING (nlfid, station_direction)
WHERE b.edition = a.edition + 1 AND common > 0
