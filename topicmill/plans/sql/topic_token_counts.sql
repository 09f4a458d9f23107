-- Rows per topic and word in each state.
SELECT state_id, topic_id, token_id, count(*) AS n
FROM state_tokens WHERE topic_id IS NOT NULL AND token_id IS NOT NULL GROUP BY ALL
