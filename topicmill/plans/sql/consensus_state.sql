-- The majority vote of the settled states on every position.
WITH votes AS (
    SELECT * FROM state_tokens WHERE document_id IS NOT NULL AND pos IS NOT NULL AND topic_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY state_id, document_id, pos ORDER BY row_id) = 1
), tallied AS (
    SELECT *, count(*) OVER (PARTITION BY document_id, pos, topic_id) AS support
    FROM votes JOIN sampler_states USING (state_id) WHERE NOT burn_in
)
SELECT document_id, pos, first(token_id ORDER BY state_id) AS token_id,
       first(topic_id ORDER BY support DESC, topic_id) AS topic_id, max(support) AS n_votes, count(*) AS n_states
FROM tallied GROUP BY document_id, pos
