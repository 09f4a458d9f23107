-- The first row of every id, found all at once.
SELECT token_id, token, 0::BIGINT AS dfs, state_id AS first_state_id, row_id AS first_row_id
FROM state_tokens WHERE token_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY token_id ORDER BY state_id, row_id) = 1
