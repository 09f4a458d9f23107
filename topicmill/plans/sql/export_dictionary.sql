-- The exported dictionary, in which an empty word reads back as null.
WITH words AS (
    SELECT token_id, first(token ORDER BY state_id, row_id) AS token
    FROM state_tokens WHERE token_id IS NOT NULL GROUP BY token_id
)
SELECT token_id, nullif(token, '') AS token, 0::BIGINT AS dfs FROM words
