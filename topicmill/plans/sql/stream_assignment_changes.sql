-- Topic changes between neighbouring states per document, counted all at once.
WITH votes AS (
    SELECT * FROM state_tokens WHERE document_id IS NOT NULL AND pos IS NOT NULL AND topic_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY state_id, document_id, pos ORDER BY row_id) = 1
), compared AS (
    SELECT *, lag(topic_id) OVER (PARTITION BY document_id, pos ORDER BY state_id) AS earlier FROM votes
)
SELECT document_id, count(DISTINCT pos) AS n_positions, count(earlier) AS n_comparisons,
       count(*) FILTER (earlier <> topic_id) AS n_changes, n_changes / nullif(n_comparisons, 0) AS change_rate
FROM compared GROUP BY document_id
