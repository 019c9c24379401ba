SELECT id, max_duration_minutes, max_length_miles,
    max_duration_minutes * max_length_miles AS total_impact_factor
FROM occurrences
