SELECT DISTINCT id FROM occurrence_labels WHERE label = 'No'
