-- The four reverse views of each state.
WITH pairs AS (
    SELECT state_id, 'token_topic' AS pair_name, token_id AS key_a, topic_id AS key_b FROM state_tokens
    UNION ALL SELECT state_id, 'topic_document', topic_id, document_id FROM state_tokens
    UNION ALL SELECT state_id, 'document_token', document_id, token_id FROM state_tokens
    UNION ALL SELECT state_id, 'token_document', token_id, document_id FROM state_tokens
)
SELECT state_id, pair_name, key_a, key_b,
       count(*) / sum(count(*)) OVER (PARTITION BY state_id, pair_name, key_a) AS weight
FROM pairs WHERE key_a IS NOT NULL GROUP BY state_id, pair_name, key_a, key_b
QUALIFY key_b IS NOT NULL
