WITH RECURSIVE dense AS (
    SELECT floor(to_point_lat * 100)::INT AS y, floor(to_point_lon * 100)::INT AS x,
        count(*) AS fact_rows, coalesce(sum(total_impact_factor), 0) AS impact
    FROM wide_facts
    WHERE abs(to_point_lat) <= 90 AND abs(to_point_lon) <= 180
        AND NOT (to_point_lat = 0 AND to_point_lon = 0)
    GROUP BY ALL
    HAVING count(*) >= 3
), reachable AS (
    SELECT y AS cell_y, x AS cell_x, fact_rows, y, x FROM dense
    UNION
    SELECT cell_y, cell_x, r.fact_rows, d.y, d.x
    FROM reachable r JOIN dense d
        ON d.y BETWEEN r.y - 1 AND r.y + 1 AND d.x BETWEEN r.x - 1 AND r.x + 1
)
SELECT cell_y, cell_x, reachable.fact_rows, min(y) AS zone_y, first(x ORDER BY y, x) AS zone_x,
    count(*) AS zone_cells, sum(impact) AS zone_impact
FROM reachable JOIN dense USING (y, x)
GROUP BY ALL
