-- The most recently delivered row of each id in "timed".
FROM timed
WHERE id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY id
    ORDER BY landed_at DESC, bottleneck_summary_index DESC, start_date DESC, end_date DESC,
        from_intersection_name DESC, to_intersection_name DESC, direction DESC,
        max_duration_minutes DESC, start_segment_offset_miles DESC, end_segment_offset_miles DESC,
        max_length_miles DESC, from_point_lat DESC, from_point_lon DESC, to_point_lat DESC,
        to_point_lon DESC, xd_seg_id DESC, source_name DESC)
