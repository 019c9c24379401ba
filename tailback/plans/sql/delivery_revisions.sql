WITH $timed,
readings AS (
    SELECT id, landed_at,
        struct_pack(start_date_utc, end_date_utc, max_duration_minutes, max_length_miles) AS reading
    FROM timed
    WHERE id IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY id, landed_at
        ORDER BY start_date_utc DESC, end_date_utc DESC, max_duration_minutes DESC,
            max_length_miles DESC)
), changes AS (
    FROM readings
    QUALIFY reading IS DISTINCT FROM lag(reading) OVER (PARTITION BY id ORDER BY landed_at)
)
SELECT id, (row_number() OVER arrival)::INT AS revision, reading.*,
    landed_at AS valid_from, lead(landed_at) OVER arrival AS valid_to
FROM changes
WINDOW arrival AS (PARTITION BY id ORDER BY landed_at)
