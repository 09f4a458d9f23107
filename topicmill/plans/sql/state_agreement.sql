-- Equal topics and normalized mutual information of every two states.
WITH votes AS (
    SELECT * FROM state_tokens WHERE document_id IS NOT NULL AND pos IS NOT NULL AND topic_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY state_id, document_id, pos ORDER BY row_id) = 1
), pairs AS (
    SELECT a.state_id AS state_a, b.state_id AS state_b, count(*) AS n_positions,
           avg((a.topic_id = b.topic_id)::INTEGER) AS same_share,
           entropy(a.topic_id) + entropy(b.topic_id) AS apart, entropy(a.topic_id || ' ' || b.topic_id) AS joint,
           2 * (apart - joint) / nullif(apart, 0) AS nmi
    FROM votes a JOIN votes b USING (document_id, pos) WHERE a.state_id < b.state_id GROUP BY a.state_id, b.state_id
)
SELECT state_a, state_b, n_positions, same_share, if(nmi < 1e-9, 0, nmi) AS nmi FROM pairs
