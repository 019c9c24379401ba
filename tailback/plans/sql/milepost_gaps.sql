WITH $map_rows,
spans AS (
    SELECT struct_pack(map_version, nlfid, station_direction) AS road, xd_seg_id,
        least(beg_tick, end_tick) AS lo, greatest(beg_tick, end_tick) AS hi
    FROM map_rows
    WHERE COLUMNS(* EXCLUDE (start_date, end_date)) IS NOT NULL AND beg_tick != end_tick
), pieces AS (
    SELECT road, mark, lead(mark) OVER (PARTITION BY road ORDER BY mark) AS next_mark
    FROM (SELECT DISTINCT road, unnest([lo, hi]) AS mark FROM spans)
    QUALIFY next_mark IS NOT NULL
), kinds AS (
    SELECT p.road, mark, next_mark,
        CASE count(DISTINCT xd_seg_id) WHEN 0 THEN 'gap' WHEN 1 THEN 'once' ELSE 'overlap' END
            AS kind
    FROM pieces p LEFT JOIN spans s ON s.road = p.road AND lo <= mark AND hi >= next_mark
    GROUP BY p.road, mark, next_mark
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY road ORDER BY mark)
        - row_number() OVER (PARTITION BY road, kind ORDER BY mark) AS run
    FROM kinds
)
SELECT road.map_version, road.nlfid, road.station_direction,
    min(mark) / 1000 AS from_milepost, max(next_mark) / 1000 AS to_milepost, kind
FROM runs
WHERE kind != 'once'
GROUP BY road, kind, run
