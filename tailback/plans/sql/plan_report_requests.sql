WITH $map_rows, $corridor_rows, $windowed, $planned
FROM planned
