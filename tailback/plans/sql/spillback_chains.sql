WITH RECURSIVE $timed, $latest,
queues AS (FROM latest WHERE start_date_utc <= end_date_utc),
parents AS (
    SELECT c.id, first(p.id ORDER BY p.start_date_utc DESC, p.id) AS parent_id
    FROM queues c
    JOIN queues p ON c.to_intersection_name = p.from_intersection_name AND c.direction = p.direction
    WHERE c.to_intersection_name != ''
        AND p.start_date_utc < c.start_date_utc AND c.start_date_utc <= p.end_date_utc
    GROUP BY c.id
), ancestors AS (
    SELECT id, parent_id, parent_id AS ancestor, 1 AS steps FROM parents
    UNION ALL
    SELECT a.id, a.parent_id, p.parent_id, steps + 1 FROM ancestors a JOIN parents p
        ON p.id = ancestor
)
SELECT id, parent_id, arg_max(ancestor, steps) AS root_id, max(steps) AS depth
FROM ancestors
GROUP BY id, parent_id
