-- Each corridor with those of the "map_rows", in any version, that have a milepost inside it.
SELECT corridor_id, map_version, xd_seg_id, ctl_beg, ctl_end
FROM corridors JOIN map_rows USING (nlfid, station_direction)
WHERE xd_seg_id IS NOT NULL
    AND (ctl_beg BETWEEN milepost_lo AND milepost_hi OR ctl_end BETWEEN milepost_lo AND milepost_hi)
