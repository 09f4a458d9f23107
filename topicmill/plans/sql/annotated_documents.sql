-- Every document's words and topics from its last state.
WITH kept AS (
    SELECT * FROM state_tokens WHERE document_id IS NOT NULL AND pos IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY state_id, document_id, pos ORDER BY row_id) = 1
)
SELECT document_id, state_id, count(*) AS n_tokens, string_agg(coalesce(token, ''), ' ' ORDER BY pos) AS text,
       string_agg(coalesce(topic_id::VARCHAR, '?'), ' ' ORDER BY pos) AS topics
FROM kept GROUP BY document_id, state_id QUALIFY state_id = max(state_id) OVER (PARTITION BY document_id)
