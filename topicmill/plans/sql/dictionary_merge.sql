-- The published dictionary and the ids that the states add to it.
SELECT token_id, token, dfs, NULL::BIGINT AS added_by FROM saved_dictionary
UNION ALL
SELECT token_id, first(token ORDER BY state_id, row_id), 0, min(state_id) FROM state_tokens
WHERE token_id IS NOT NULL AND token_id NOT IN (SELECT token_id FROM saved_dictionary) GROUP BY token_id
