WITH $located,
sorted AS (
    SELECT to_intersection_name, direction, count(*) AS fact_rows,
        list_sort(list(max_duration_minutes)) AS durations,
            list_sort(list(max_length_miles)) AS lengths
    FROM located
    WHERE max_duration_minutes >= 0 AND max_length_miles >= 0
    GROUP BY ALL
)
SELECT to_intersection_name, direction, fact_rows,
    durations[(50 * fact_rows + 99) // 100] AS minutes_p50,
    durations[(80 * fact_rows + 99) // 100] AS minutes_p80,
    durations[(95 * fact_rows + 99) // 100] AS minutes_p95,
    lengths[(50 * fact_rows + 99) // 100] AS miles_p50,
    lengths[(80 * fact_rows + 99) // 100] AS miles_p80,
    lengths[(95 * fact_rows + 99) // 100] AS miles_p95
FROM sorted
