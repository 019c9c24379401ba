WITH $current_map
FROM current_map
