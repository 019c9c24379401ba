WITH clocked AS (
    SELECT stored, max_duration_minutes,
        max_duration_minutes * max_length_miles AS total_impact_factor,
        [*COLUMNS('^h\d+')] AS stored_cells,
        date_trunc('second', timezone('America/New_York', timezone('UTC', start_date_utc)))
            AS began,
        date_trunc('second', timezone('America/New_York', timezone('UTC', end_date_utc))) AS ended,
        hour(began) AS start_hour_et, minute(began) AS start_minute_et,
        hour(ended) AS end_hour_et, minute(ended) AS end_minute_et
    FROM wide_facts stored
), $allocated
SELECT
    stored.id,
    stored.start_date_utc,
    list_filter([
        if(began IS DISTINCT FROM stored.start_date_et, 'start_date_et', NULL),
        if(ended IS DISTINCT FROM stored.end_date_et, 'end_date_et', NULL),
        if(start_hour_et IS DISTINCT FROM stored.start_hour_et, 'start_hour_et', NULL),
        if(start_minute_et IS DISTINCT FROM stored.start_minute_et, 'start_minute_et', NULL),
        if(end_hour_et IS DISTINCT FROM stored.end_hour_et, 'end_hour_et', NULL),
        if(end_minute_et IS DISTINCT FROM stored.end_minute_et, 'end_minute_et', NULL),
        if((total_impact_factor IS NULL) != (stored.total_impact_factor IS NULL)
           OR abs(total_impact_factor - stored.total_impact_factor) > 0.005,
           'total_impact_factor', NULL)
    ], lambda name: name IS NOT NULL) || [
        'h' || (n - 1) FOR n IN range(1, 25)
        IF (cells[n] IS NULL) != (stored_cells[n] IS NULL)
            OR abs(cells[n] - stored_cells[n]) > 0.005
    ] AS wrong_columns,
    coalesce(list_sum(stored_cells), 0) - coalesce(list_sum(cells), 0) AS impact_error
FROM allocated
WHERE len(wrong_columns) > 0
