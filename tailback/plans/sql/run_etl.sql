WITH $timed, $scored,
facts AS (
    FROM wide_facts
    UNION ALL BY NAME
    FROM scored WHERE start_date_et::DATE BETWEEN '2024-03-01' AND '2024-05-31'
), $hourly, $summary
FROM summary
