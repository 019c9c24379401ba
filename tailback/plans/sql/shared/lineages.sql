-- Every segment id with the smallest id and the number of ids that "crossings" connect it to.
WITH RECURSIVE links AS (
    SELECT unnest([old_seg_id, new_seg_id]) AS a, unnest([new_seg_id, old_seg_id]) AS b
    FROM crossings
    WHERE 2 * common >= least(old_length, new_length)
), reachable AS (
    SELECT xd_seg_id, xd_seg_id AS reached FROM segment_map WHERE xd_seg_id IS NOT NULL
    UNION
    SELECT xd_seg_id, b FROM reachable JOIN links ON a = reached
)
SELECT xd_seg_id, min(reached) AS lineage_id, count(*) AS lineage_size
FROM reachable
GROUP BY xd_seg_id
