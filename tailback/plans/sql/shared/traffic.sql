-- The unflagged rows of "timed", once for each corridor whose "corridor_rows" hold their segment.
FROM timed JOIN (SELECT DISTINCT corridor_id, xd_seg_id FROM corridor_rows) USING (xd_seg_id)
WHERE NOT flagged
