-- Earlier exports added up and rescaled per document.
WITH sums AS (
    SELECT document_id, topic_id, sum(CASE WHEN isfinite(weight) THEN weight ELSE 0 END) AS summed
    FROM saved_document_weights WHERE document_id IS NOT NULL AND topic_id IS NOT NULL GROUP BY ALL
)
SELECT document_id, topic_id, summed / nullif(sum(summed) OVER (PARTITION BY document_id), 0) AS weight FROM sums
