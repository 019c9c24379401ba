SELECT *, count(*) OVER (PARTITION BY id) AS copies
FROM wide_facts
WHERE id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY id
    ORDER BY end_date_utc DESC, bottleneck_summary_index DESC, start_date_utc DESC,
        from_intersection_name DESC, to_intersection_name DESC, direction DESC,
        max_duration_minutes DESC, start_segment_offset_miles DESC, end_segment_offset_miles DESC,
        max_length_miles DESC, from_point_lat DESC, from_point_lon DESC, to_point_lat DESC,
        to_point_lon DESC, start_date_et DESC, end_date_et DESC, start_hour_et DESC,
        start_minute_et DESC, end_hour_et DESC, end_minute_et DESC, total_impact_factor DESC,
        h0 DESC, h1 DESC, h2 DESC, h3 DESC, h4 DESC, h5 DESC, h6 DESC, h7 DESC, h8 DESC,
        h9 DESC, h10 DESC, h11 DESC, h12 DESC, h13 DESC, h14 DESC, h15 DESC, h16 DESC, h17 DESC,
        h18 DESC, h19 DESC, h20 DESC, h21 DESC, h22 DESC, h23 DESC)
UNION ALL
SELECT *, count(*) FROM wide_facts WHERE id IS NULL GROUP BY ALL
