WITH $timed, $latest, $close_pairs
SELECT id, first(other_id ORDER BY other_ended DESC, other_began, other_id) AS covered_by
FROM close_pairs
WHERE other_began <= began AND other_ended >= ended
    AND (other_began < began OR other_ended > ended OR other_id < id)
GROUP BY id
