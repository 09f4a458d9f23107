-- The faults of each export.
WITH good AS (
    SELECT * FROM saved_document_weights
    WHERE document_id IS NOT NULL AND topic_id IS NOT NULL AND isfinite(weight) AND weight >= 0
), totals AS (
    SELECT bundle_id, document_id, count(*) AS n, count(DISTINCT topic_id) AS pairs, sum(weight) AS total,
           document_id NOT IN (SELECT document_id FROM document_index) AS is_unknown
    FROM good GROUP BY bundle_id, document_id
), bundles AS (
    SELECT bundle_id, count(*) AS n_rows FROM saved_document_weights GROUP BY bundle_id
)
SELECT bundle_id, n_rows, (n_rows - coalesce(sum(n), 0))::BIGINT AS n_bad,
       coalesce(sum(n - pairs), 0)::BIGINT AS n_repeated, count(document_id) AS n_documents,
       count(*) FILTER (is_unknown) AS n_unknown,
       min(total) AS min_total, avg(total) AS mean_total, max(total) AS max_total
FROM bundles LEFT JOIN totals USING (bundle_id) GROUP BY bundle_id, n_rows
