WITH $timed, $scored, $map_rows, $corridor_rows,
facts AS (
    FROM scored JOIN (SELECT DISTINCT corridor_id, xd_seg_id FROM corridor_rows) USING (xd_seg_id)
    WHERE isodow(start_date_et) <= 5
), $hourly,
totals AS (
    SELECT corridor_id, sum(coalesce(cell, 0)) AS all_impact,
        (SELECT count(DISTINCT date_et) FROM timed WHERE isodow(date_et) <= 5) AS days
    FROM hourly
    GROUP BY corridor_id
), busy AS (
    SELECT corridor_id, hour, count(DISTINCT date_et) FILTER (cell != 0) / days AS share,
        sum(coalesce(cell, 0)) / nullif(all_impact, 0) AS part,
        hour - row_number() OVER (PARTITION BY corridor_id ORDER BY hour) AS run
    FROM hourly JOIN totals USING (corridor_id)
    GROUP BY corridor_id, hour, days, all_impact
    HAVING share >= 0.2 AND days >= 10
)
SELECT corridor_id, min(hour) AS first_hour, max(hour) AS last_hour, avg(share) AS congested_share,
    sum(part) AS impact_share
FROM busy
GROUP BY corridor_id, run
