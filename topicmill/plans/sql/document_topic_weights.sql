-- Count, total and weight per document and topic in each state.
SELECT state_id, document_id, topic_id, count(*) AS n,
       (sum(count(*)) OVER (PARTITION BY state_id, document_id))::BIGINT AS total, n / total AS weight
FROM state_tokens WHERE document_id IS NOT NULL GROUP BY state_id, document_id, topic_id
QUALIFY topic_id IS NOT NULL
