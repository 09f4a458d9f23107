-- Each topic's 20 most frequent words, computed all at once.
WITH cells AS (
    SELECT topic_id, token_id, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY topic_id) AS weight
    FROM state_tokens WHERE topic_id IS NOT NULL GROUP BY topic_id, token_id
)
SELECT topic_id, (row_number() OVER (PARTITION BY topic_id ORDER BY n DESC, token_id))::INTEGER AS rank,
       token_id, n, weight
FROM cells WHERE token_id IS NOT NULL QUALIFY rank <= 20
