-- Each row of "clocked" with its 24 cells as a list.
SELECT *, [
    CASE WHEN start_hour_et IS NULL OR end_hour_et IS NULL THEN 0
         WHEN n < start_hour_et OR n > end_hour_et THEN 0
         WHEN total_impact_factor IS NULL THEN NULL
         WHEN start_hour_et = end_hour_et THEN total_impact_factor
         WHEN max_duration_minutes = 0 THEN 0
         WHEN n = start_hour_et
             THEN total_impact_factor * ((60 - start_minute_et) / max_duration_minutes)
         WHEN n = end_hour_et THEN total_impact_factor * (end_minute_et / max_duration_minutes)
         ELSE (60 / max_duration_minutes) * total_impact_factor END
    FOR n IN range(24)] AS cells
FROM clocked
