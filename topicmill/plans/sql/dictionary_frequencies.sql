-- Each state's dictionary with term and document frequencies.
WITH sizes AS (
    SELECT state_id, count(DISTINCT document_id) AS n_documents FROM state_tokens GROUP BY state_id
)
SELECT state_id, token_id, first(token ORDER BY row_id) AS token, count(*) AS tf, count(DISTINCT document_id) AS dfs,
       ln(n_documents / nullif(dfs, 0)) AS idf
FROM state_tokens JOIN sizes USING (state_id) WHERE token_id IS NOT NULL GROUP BY state_id, token_id, n_documents
