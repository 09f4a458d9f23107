-- Weights per topic and word, pooled over all rows.
SELECT topic_id, token_id, count(*) / sum(count(*)) OVER (PARTITION BY topic_id) AS weight
FROM state_tokens WHERE topic_id IS NOT NULL GROUP BY topic_id, token_id
QUALIFY token_id IS NOT NULL
