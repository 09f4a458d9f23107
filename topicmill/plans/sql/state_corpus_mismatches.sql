-- Documents that states lack, have in part, or have with other words.
WITH used AS (
    SELECT * FROM state_tokens WHERE document_id IS NOT NULL AND pos IS NOT NULL
), holders AS (
    SELECT document_id, count(DISTINCT state_id) AS n_states FROM used GROUP BY ALL
), positions AS (
    SELECT document_id, pos, count(DISTINCT state_id) AS states, count(DISTINCT token_id) AS ids FROM used GROUP BY ALL
)
SELECT document_id, n_states, (SELECT count(DISTINCT state_id) FROM state_tokens) - n_states AS n_absent,
       count(*) AS n_positions, count(*) FILTER (states < n_states) AS n_gaps, count(*) FILTER (ids > 1) AS n_conflicts
FROM holders JOIN positions USING (document_id) GROUP BY document_id, n_states
HAVING n_absent > 0 OR n_gaps > 0 OR n_conflicts > 0
