WITH $timed, $map_rows, $corridor_rows, $traffic,
steps AS (
    SELECT corridor_id, instant,
        sum(sum(step)) OVER (PARTITION BY corridor_id ORDER BY instant) AS depth
    FROM (
        SELECT corridor_id, unnest([start_date_utc, end_date_utc]) AS instant,
            unnest([1, -1]) AS step
        FROM traffic
        WHERE start_date_utc < end_date_utc)
    GROUP BY corridor_id, instant
), stretches AS (
    SELECT corridor_id, timezone('UTC', min(instant)) AS began,
        timezone('UTC', max(instant)) AS ended
    FROM (
        SELECT *, count(*) FILTER (depth = 0) OVER (PARTITION BY corridor_id ORDER BY instant DESC)
            AS run
        FROM steps)
    GROUP BY corridor_id, run
), days AS (
    SELECT *, unnest(generate_series(
        timezone('America/New_York', began)::DATE,
        timezone('America/New_York', ended)::DATE,
        INTERVAL 1 DAY)) AS midnight
    FROM stretches
), pieces AS (
    SELECT corridor_id, midnight::DATE AS date_et,
        epoch(least(ended, timezone('America/New_York', midnight + INTERVAL 1 DAY)))
            - epoch(greatest(began, timezone('America/New_York', midnight))) AS elapsed
    FROM days
)
SELECT corridor_id, date_et, sum(elapsed)::BIGINT AS congested_seconds, count(*) AS spells,
    max(elapsed)::BIGINT AS longest_seconds
FROM pieces
WHERE elapsed > 0
GROUP BY ALL
