WITH facts AS (FROM wide_facts), $hourly
SELECT
    bottleneck_summary_index, id, start_date_utc, end_date_utc, from_intersection_name,
    to_intersection_name, direction, max_duration_minutes, start_segment_offset_miles,
    end_segment_offset_miles, max_length_miles, from_point_lat, from_point_lon, to_point_lat,
    to_point_lon, start_date_et, end_date_et, start_hour_et, start_minute_et, end_hour_et,
    end_minute_et, total_impact_factor, hour, cell AS impact_factor
FROM hourly
