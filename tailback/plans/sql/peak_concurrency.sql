WITH spans AS (
    SELECT timezone('UTC', min(start_date_utc)) AS began,
        timezone('UTC', max(end_date_utc)) AS ended
    FROM wide_facts
    WHERE id IS NOT NULL AND start_date_utc < end_date_utc
    GROUP BY id
), days AS (
    SELECT midnight::DATE AS date_et, ended,
        greatest(began, timezone('America/New_York', midnight)) AS entered
    FROM (
        SELECT *, unnest(generate_series(
            timezone('America/New_York', began)::DATE,
            timezone('America/New_York', ended)::DATE,
            INTERVAL 1 DAY)) AS midnight
        FROM spans)
    WHERE entered < ended
), levels AS (
    SELECT date_et, instant, count(*) AS active_ids,
        count(*) FILTER (entered <= instant AND instant < ended) AS peak_active
    FROM (SELECT DISTINCT date_et, entered AS instant FROM days) JOIN days USING (date_et)
    GROUP BY ALL
)
SELECT date_et, active_ids, peak_active, timezone('UTC', instant) AS peak_at_utc
FROM levels
QUALIFY 1 = row_number() OVER (PARTITION BY date_et ORDER BY peak_active DESC, instant)
