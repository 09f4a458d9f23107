-- Weights per document and topic, pooled over all rows.
SELECT document_id, topic_id, count(*) / sum(count(*)) OVER (PARTITION BY document_id) AS weight
FROM state_tokens WHERE document_id IS NOT NULL GROUP BY document_id, topic_id
QUALIFY topic_id IS NOT NULL
