-- The map rows valid on the standard run date.
FROM segment_map WHERE start_date <= '2024-06-03' AND coalesce(end_date >= '2024-06-03', true)
