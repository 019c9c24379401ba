WITH $timed, $map_rows,
entries AS (
    SELECT DISTINCT xd_seg_id, nlfid, station_direction, beg_tick, end_tick
    FROM map_rows
    WHERE COLUMNS(* EXCLUDE (start_date, end_date)) IS NOT NULL
        AND map_version = 24.1 AND station_direction IN ('Upstation', 'Downstation')
), queues AS (
    SELECT nlfid, station_direction, max_duration_minutes,
        round(max_length_miles::DECIMAL(30, 12) * 1000)::BIGINT AS reach,
        if(station_direction = 'Upstation', end_tick - reach, end_tick) AS lo
    FROM timed JOIN entries USING (xd_seg_id)
    WHERE NOT flagged AND max_duration_minutes > 0 AND max_length_miles > 0
), touching AS (
    SELECT *, least(lo + reach, greatest(beg_tick, end_tick))
        - greatest(lo, least(beg_tick, end_tick)) AS common
    FROM queues JOIN entries USING (nlfid, station_direction)
)
SELECT nlfid, station_direction, xd_seg_id, count(*) AS touches,
    sum(max_duration_minutes * common / 1000) AS impact_factor
FROM touching
WHERE common > 0
GROUP BY ALL
