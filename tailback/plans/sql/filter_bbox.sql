SELECT *
FROM occurrence_labels
WHERE to_point_lon BETWEEN -84.40074758438617e0 AND -84.29757909632198e0
    AND to_point_lat BETWEEN 39.238639244e0 AND 39.291402456e0
