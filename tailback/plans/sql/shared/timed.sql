-- Every occurrence with its readable times, its local start date, its impact and its flag.
WITH instants AS (
    SELECT *, try_cast(regexp_extract(
        COLUMNS('^(start|end)_date'),
        '^\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:\d\d)\z'
    ) AS TIMESTAMPTZ) AS "\1_at"
    FROM occurrences
)
SELECT
    * EXCLUDE (start_at, end_at),
    date_trunc('second', timezone('UTC', start_at)) AS start_date_utc,
    date_trunc('second', timezone('UTC', end_at)) AS end_date_utc,
    date_trunc('second', timezone('America/New_York', start_at)) AS start_date_et,
    date_trunc('second', timezone('America/New_York', end_at)) AS end_date_et,
    timezone('America/New_York', start_at)::DATE AS date_et,
    max_duration_minutes * max_length_miles AS total_impact_factor,
    EXISTS (
        FROM occurrence_labels l WHERE l.label = 'No' AND l.id IS NOT DISTINCT FROM instants.id
    ) AS flagged
FROM instants
