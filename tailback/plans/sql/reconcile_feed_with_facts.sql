WITH $timed, $latest,
compared AS (
    SELECT
        coalesce(f.id, l.id[:36]) AS the_id,
        count(f.id) AS copies,
        count(l.id) > 0 AS delivered,
        if(delivered, max(l.start_date_utc), max(f.start_date_utc)) AS began,
        bool_or((f.start_date_utc, f.end_date_utc, f.max_duration_minutes, f.max_length_miles)
            IS DISTINCT FROM
            (l.start_date_utc, l.end_date_utc, l.max_duration_minutes, l.max_length_miles))
                AS differs
    FROM wide_facts f FULL JOIN latest l ON f.id = l.id[:36]
    WHERE the_id IS NOT NULL
    GROUP BY the_id
), marked AS (
    SELECT *, EXISTS (FROM occurrence_labels WHERE label = 'No' AND id = the_id) AS flagged
    FROM compared
)
SELECT
    timezone('America/New_York', timezone('UTC', began))::DATE AS date_et,
    CASE WHEN flagged THEN 'flagged' WHEN copies = 0 THEN 'missing'
         WHEN NOT delivered THEN 'undelivered' WHEN differs THEN 'outdated'
         WHEN copies > 1 THEN 'repeated' ELSE 'current' END AS state,
    count(*) AS ids,
    sum(copies)::BIGINT AS stored_rows
FROM marked
WHERE copies > 0 OR NOT flagged
GROUP BY ALL
