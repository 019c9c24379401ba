WITH $timed,
placed AS (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, start_date_utc) - to_minutes(unnest([0, 15, 30, 45]))
        AS window_start_utc
    FROM timed
    WHERE id IS NOT NULL AND xd_seg_id IS NOT NULL AND start_date_utc IS NOT NULL
        AND max_duration_minutes > 0 AND max_length_miles > 0
)
SELECT xd_seg_id, window_start_utc, count(*) AS ids, round(sum(impact), 2) AS impact_factor
FROM (
    SELECT xd_seg_id, window_start_utc, id, max(total_impact_factor) AS impact
    FROM placed GROUP BY ALL)
GROUP BY xd_seg_id, window_start_utc
HAVING impact_factor >= 300
