WITH $map_rows, $crossings, $lineages
FROM lineages
