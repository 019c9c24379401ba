WITH $timed,
starts AS (
    SELECT xd_seg_id, start_date_utc AS began, max(end_date_utc) AS ended, count(*) AS queues,
        max(max_length_miles) AS longest
    FROM timed
    WHERE xd_seg_id IS NOT NULL AND start_date_utc <= end_date_utc
    GROUP BY ALL
), openings AS (
    SELECT xd_seg_id, began AS spell_start_utc
    FROM starts a
    WHERE NOT EXISTS (
        FROM starts b
        WHERE b.xd_seg_id = a.xd_seg_id AND b.began < a.began
            AND a.began < b.ended + INTERVAL 15 MINUTE)
)
SELECT s.xd_seg_id, spell_start_utc, max(ended) AS spell_end_utc, sum(queues)::BIGINT AS rows_seen,
    max(longest) AS longest_queue_miles
FROM starts s ASOF JOIN openings o ON s.xd_seg_id = o.xd_seg_id AND began >= spell_start_utc
GROUP BY ALL
