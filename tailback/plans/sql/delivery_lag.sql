WITH $timed,
first_rows AS (
    SELECT min(date_et) AS began,
        timezone('America/New_York', timezone('UTC', min(landed_at)))::DATE AS arrived
    FROM timed
    WHERE id IS NOT NULL
    GROUP BY id
), lags AS (
    SELECT date_trunc('month', began)::DATE AS month_start, (arrived - began)::INT AS lag_days,
        count(*) AS ids
    FROM first_rows
    WHERE began IS NOT NULL
    GROUP BY ALL
)
SELECT *, sum(ids) OVER (PARTITION BY month_start ORDER BY lag_days)
    / sum(ids) OVER (PARTITION BY month_start) AS arrived_share
FROM lags
