-- Document lengths and topic sizes in each state.
SELECT state_id, 'document' AS kind, document_id AS group_id, count(*) AS total
FROM state_tokens WHERE document_id IS NOT NULL GROUP BY ALL
UNION ALL
SELECT state_id, 'topic', topic_id, count(*) FROM state_tokens WHERE topic_id IS NOT NULL GROUP BY ALL
