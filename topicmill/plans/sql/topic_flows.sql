-- Positions by their topic in one state of a chain and in the next.
WITH votes AS (
    SELECT * FROM state_tokens WHERE document_id IS NOT NULL AND pos IS NOT NULL AND topic_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY state_id, document_id, pos ORDER BY row_id) = 1
), steps AS (
    SELECT state_id AS from_state,
           lead(state_id) OVER (PARTITION BY chain_name ORDER BY iteration, state_id) AS to_state
    FROM sampler_states
)
SELECT from_state, to_state, a.topic_id AS from_topic, b.topic_id AS to_topic, count(*) AS n,
       count(*) / sum(count(*)) OVER (PARTITION BY from_state, a.topic_id) AS share
FROM steps JOIN votes a ON a.state_id = from_state
JOIN votes b ON b.state_id = to_state AND a.document_id = b.document_id AND a.pos = b.pos
GROUP BY from_state, to_state, a.topic_id, b.topic_id
