WITH $current_map
SELECT map_version FROM current_map WHERE map_version IS NOT NULL ORDER BY map_version DESC LIMIT 1
