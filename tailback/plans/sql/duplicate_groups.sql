WITH RECURSIVE $timed, $latest, $close_pairs,
reachable AS (
    SELECT id AS origin, id FROM close_pairs GROUP BY id HAVING id < min(other_id)
    UNION
    SELECT origin, other_id FROM reachable JOIN close_pairs USING (id) WHERE origin < other_id
)
SELECT id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reachable
GROUP BY id
