-- Every id with the word of its first row in each state.
SELECT state_id, token_id, first(token ORDER BY row_id) AS token
FROM state_tokens WHERE token_id IS NOT NULL GROUP BY state_id, token_id
