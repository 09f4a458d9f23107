-- Document-topic weights of each state from 0.001 up.
SELECT state_id, document_id, topic_id, count(*) / sum(count(*)) OVER (PARTITION BY state_id, document_id) AS weight
FROM state_tokens WHERE document_id IS NOT NULL AND topic_id IS NOT NULL GROUP BY state_id, document_id, topic_id
QUALIFY weight >= 0.001
