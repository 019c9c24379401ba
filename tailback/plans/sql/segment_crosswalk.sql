WITH $map_rows, $crossings
SELECT nlfid, station_direction, old_version, old_seg_id, new_version, new_seg_id,
    common / 1000 AS overlap_miles, common / old_length AS old_share,
        common / new_length AS new_share
FROM crossings
