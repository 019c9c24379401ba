SELECT corridor_id, id, file_name
FROM occurrence_labels JOIN corridors USING (direction)
WHERE label = 'No'
    AND to_point_lon BETWEEN lon_min AND lon_max AND to_point_lat BETWEEN lat_min AND lat_max
