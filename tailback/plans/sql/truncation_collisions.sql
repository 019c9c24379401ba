WITH names AS (
    SELECT name, count(*) AS uses
    FROM (SELECT unnest([from_intersection_name, to_intersection_name]) AS name FROM occurrences)
    WHERE name IS NOT NULL
    GROUP BY name
)
SELECT name[:50] AS stored_name, count(*) AS full_names, sum(uses)::BIGINT AS mentions,
    max(length(name))::INT AS longest, first(name ORDER BY uses DESC, name) AS commonest_name
FROM names
GROUP BY stored_name
HAVING full_names > 1
