-- Groups of ids that chains of shared words connect.
WITH RECURSIVE spellings AS (
    SELECT DISTINCT token_id, nullif(token, '') AS word FROM state_tokens WHERE token_id IS NOT NULL
), links AS (
    SELECT DISTINCT a.token_id AS source, b.token_id AS target FROM spellings a JOIN spellings b USING (word)
), reached(token_id, other) AS (
    SELECT token_id, token_id FROM spellings
    UNION SELECT token_id, target FROM reached JOIN links ON source = other
), members AS (
    SELECT token_id, min(other) AS group_id FROM reached GROUP BY token_id
), sizes AS (
    SELECT group_id, count(DISTINCT token_id) AS n_ids, count(DISTINCT word) AS n_words
    FROM members JOIN spellings USING (token_id) GROUP BY group_id
)
SELECT token_id, group_id, n_ids, n_words FROM members JOIN sizes USING (group_id)
