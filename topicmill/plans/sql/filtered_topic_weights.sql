-- Topic-word weights without stop words and very rare or very common words.
WITH words AS (
    SELECT token_id, first(token ORDER BY state_id, row_id) AS token
    FROM state_tokens WHERE token_id IS NOT NULL GROUP BY token_id
), usual AS (
    SELECT token_id FROM state_tokens GROUP BY token_id
    HAVING count(DISTINCT document_id) BETWEEN 2 AND (SELECT count(DISTINCT document_id) / 2 FROM state_tokens)
), kept AS (
    SELECT * FROM words JOIN usual USING (token_id)
    WHERE NOT EXISTS (SELECT 1 FROM stop_words WHERE lower(word) = lower(token))
)
SELECT topic_id, token_id, kept.token, count(*) / sum(count(*)) OVER (PARTITION BY topic_id) AS weight
FROM state_tokens JOIN kept USING (token_id) WHERE topic_id IS NOT NULL GROUP BY topic_id, token_id, kept.token
