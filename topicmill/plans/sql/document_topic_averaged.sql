-- Weights per document and topic, averaged over states.
WITH shares AS (
    SELECT state_id, document_id, topic_id, count(*) / sum(count(*)) OVER (PARTITION BY state_id, document_id) AS share
    FROM state_tokens WHERE document_id IS NOT NULL GROUP BY state_id, document_id, topic_id
), averaged AS (
    SELECT document_id, topic_id, sum(share) / sum(sum(share)) OVER (PARTITION BY document_id) AS weight
    FROM shares WHERE topic_id IS NOT NULL GROUP BY document_id, topic_id
)
SELECT * FROM averaged
