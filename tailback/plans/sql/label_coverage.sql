WITH $timed,
first_rows AS (
    SELECT id, min(date_et) AS date_et, min(landed_at) AS first_at
    FROM timed
    WHERE id IS NOT NULL
    GROUP BY id
), verdicts AS (
    SELECT id, bool_or(label IN ('Yes', 'No')) AS reviewed,
        min(landed_at) FILTER (label = 'No') AS flagged_at
    FROM occurrence_labels
    GROUP BY id
)
SELECT
    date_et,
    count(*) AS ids,
    count(*) FILTER (reviewed) AS reviewed_ids,
    count(flagged_at) AS flagged_ids,
    count(*) FILTER (flagged_at > first_at) AS flagged_late,
    flagged_ids / nullif(reviewed_ids, 0) AS duplicate_rate
FROM first_rows LEFT JOIN verdicts USING (id)
WHERE date_et IS NOT NULL
GROUP BY date_et
