-- Every request with its window, which is null if it has none.
WITH dated AS (
    SELECT *,
        try_cast(regexp_extract(start_date, '^\d{4}-\d\d-\d\d\z') AS DATE) AS first_day,
        try_cast(regexp_extract(end_date, '^\d{4}-\d\d-\d\d\z') AS DATE) AS last_day
    FROM report_requests
)
SELECT request_id, corridor_id, run_date, run_mode,
    CASE WHEN run_mode = 'weekly' THEN run_date - 9
         WHEN run_mode = 'manual' AND first_day <= last_day THEN first_day END AS window_start,
    CASE WHEN run_mode = 'weekly' THEN run_date - 3
         WHEN run_mode = 'manual' AND first_day <= last_day THEN last_day END AS window_end
FROM dated
