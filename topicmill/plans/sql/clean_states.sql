-- Rows per state and outcome of validation.
WITH checked AS (
    SELECT *, CASE WHEN n_topics IS NULL THEN 'unlisted_state'
                   WHEN document_id IS NULL OR pos IS NULL OR token_id IS NULL OR topic_id IS NULL THEN 'missing_value'
                   WHEN topic_id < 0 OR topic_id >= n_topics THEN 'bad_topic' END AS fault
    FROM state_tokens LEFT JOIN sampler_states USING (state_id)
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY fault, state_id, document_id, pos ORDER BY row_id) AS nth FROM checked
)
SELECT state_id, coalesce(fault, if(nth > 1, 'repeated_position', 'ok')) AS outcome, count(*) AS n_rows,
       count(DISTINCT document_id) AS n_documents, min(row_id) AS first_row_id, max(row_id) AS last_row_id
FROM numbered GROUP BY ALL
