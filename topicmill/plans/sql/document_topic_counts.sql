-- Rows per document and topic in each state.
SELECT state_id, document_id, topic_id, count(*) AS n
FROM state_tokens WHERE document_id IS NOT NULL AND topic_id IS NOT NULL GROUP BY ALL
