WITH $map_rows,
states AS (
    SELECT map_version, xd_seg_id,
        list_sort(list(DISTINCT (nlfid, station_direction, ctl_beg, ctl_end))) AS state
    FROM map_rows
    WHERE map_version IS NOT NULL AND xd_seg_id IS NOT NULL
    GROUP BY ALL
), steps AS (
    SELECT map_version AS new_version, lag(map_version) OVER (ORDER BY map_version) AS old_version
    FROM (SELECT DISTINCT map_version FROM states)
    QUALIFY old_version IS NOT NULL
)
SELECT new_version, xd_seg_id, old_version,
    CASE WHEN a.state IS NULL THEN 'added' WHEN b.state IS NULL THEN 'removed' ELSE 'changed' END
        AS change_kind
FROM (FROM steps JOIN states ON map_version = old_version) a
FULL JOIN (FROM steps JOIN states ON map_version = new_version) b
    USING (new_version, old_version, xd_seg_id)
WHERE a.state IS DISTINCT FROM b.state
