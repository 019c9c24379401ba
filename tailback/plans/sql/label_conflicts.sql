WITH counted AS (
    SELECT
        id,
        count(*) FILTER (label = 'No') AS no_rows,
        count(*) FILTER (label = 'Yes') AS yes_rows,
        count(*) FILTER (label != 'No' AND trim(label, ' ') IN ('no', 'No', 'nO', 'NO'))
            AS misspelt_rows,
        list_sort(list(DISTINCT file_name)) AS file_names
    FROM occurrence_labels
    WHERE id IS NOT NULL
    GROUP BY id
)
SELECT id, if(no_rows > 0, 'disputed', 'escapes') AS problem, * EXCLUDE (id)
FROM counted
WHERE if(no_rows > 0, yes_rows, misspelt_rows) > 0
