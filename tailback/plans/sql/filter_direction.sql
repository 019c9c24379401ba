SELECT * FROM occurrence_labels WHERE direction = 'Northbound'
