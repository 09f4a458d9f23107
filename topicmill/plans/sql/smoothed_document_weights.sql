-- The dense document-topic matrix with the prior added.
WITH used AS (
    SELECT * FROM state_tokens JOIN sampler_states USING (state_id)
    WHERE NOT burn_in AND isfinite(alpha) AND alpha > 0
      AND document_id IS NOT NULL AND topic_id >= 0 AND topic_id < n_topics
), lengths AS (
    SELECT state_id, document_id, n_topics, alpha, count(*) AS length,
           count(*) OVER (PARTITION BY document_id) AS n_states
    FROM used GROUP BY state_id, document_id, n_topics, alpha
), cells AS (
    SELECT state_id, document_id, topic_id, count(*) AS n FROM used GROUP BY ALL
)
SELECT document_id, topic_id, sum((coalesce(n, 0) + alpha) / (length + n_topics * alpha)) / n_states AS weight
FROM (SELECT *, unnest(range(n_topics)) AS topic_id FROM lengths)
LEFT JOIN cells USING (state_id, document_id, topic_id) GROUP BY document_id, topic_id, n_states
