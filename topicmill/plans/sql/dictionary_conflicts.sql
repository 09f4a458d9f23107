-- Ids with several words and words with several ids.
WITH words AS (
    SELECT token_id, first(token ORDER BY state_id, row_id) AS token
    FROM state_tokens WHERE token_id IS NOT NULL GROUP BY token_id
), pairs AS (
    SELECT token_id, token, count(*) AS n_rows, count(DISTINCT state_id) AS n_states,
           count(*) OVER (PARTITION BY token_id) AS words_of_id, count(*) OVER (PARTITION BY token) AS ids_of_word
    FROM state_tokens WHERE token_id IS NOT NULL AND token IS NOT NULL GROUP BY token_id, token
)
SELECT pairs.*, pairs.token IS NOT DISTINCT FROM words.token AS wins
FROM pairs JOIN words USING (token_id) WHERE words_of_id > 1 OR ids_of_word > 1
