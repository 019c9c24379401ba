SELECT *
FROM occurrences o
WHERE NOT EXISTS (FROM occurrence_labels l WHERE l.label = 'No' AND l.id IS NOT DISTINCT FROM o.id)
