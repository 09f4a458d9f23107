-- Each document's latest export, replaced by its fresh mix where it has one.
WITH shares AS (
    SELECT state_id, document_id, topic_id, count(*) / sum(count(*)) OVER (PARTITION BY state_id, document_id) AS share
    FROM state_tokens WHERE document_id IS NOT NULL GROUP BY state_id, document_id, topic_id
), fresh AS (
    SELECT document_id, topic_id, sum(share) / sum(sum(share)) OVER (PARTITION BY document_id) AS weight
    FROM shares WHERE topic_id IS NOT NULL GROUP BY document_id, topic_id
), latest AS (
    SELECT * FROM saved_document_weights WHERE document_id IS NOT NULL AND topic_id IS NOT NULL AND isfinite(weight)
    QUALIFY bundle_id = max(bundle_id) OVER (PARTITION BY document_id)
)
SELECT *, if(document_id IN (SELECT document_id FROM latest), 'replaced', 'inserted') AS outcome FROM fresh
UNION ALL
SELECT document_id, topic_id, max(weight), 'kept' FROM latest
WHERE document_id NOT IN (SELECT document_id FROM fresh) GROUP BY document_id, topic_id
