-- The ids that the published dictionary lacks.
WITH words AS (
    SELECT token_id, first(token ORDER BY state_id, row_id) AS token
    FROM state_tokens WHERE token_id IS NOT NULL GROUP BY token_id
)
SELECT * FROM words WHERE token_id NOT IN (SELECT token_id FROM saved_dictionary)
