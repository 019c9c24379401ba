WITH $timed, $map_rows, $corridor_rows, $windowed, $planned,
scopes AS (
    SELECT DISTINCT request_id, window_start, window_end, unnest(segment_ids) AS segment
    FROM planned
    WHERE status = 'ok'
)
SELECT
    request_id,
    count(flagged) AS rows_in,
    count(*) FILTER (flagged) AS rows_removed,
    count(*) FILTER (NOT flagged) AS rows_kept,
    coalesce(sum(total_impact_factor) FILTER (NOT flagged), 0) AS total_impact_factor
FROM scopes LEFT JOIN timed ON xd_seg_id = segment AND date_et BETWEEN window_start AND window_end
GROUP BY request_id
