WITH $current_map
SELECT DISTINCT map_version FROM current_map WHERE map_version IS NOT NULL
