-- "scored" with its text cut to the warehouse's lengths.
SELECT * REPLACE (
    id[:36] AS id,
    from_intersection_name[:50] AS from_intersection_name,
    to_intersection_name[:50] AS to_intersection_name,
    direction[:15] AS direction)
FROM scored
