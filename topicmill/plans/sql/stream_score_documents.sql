-- The mean topic shares of each document's known words.
WITH shares AS (
    SELECT token, topic_id, count(*) / sum(count(*)) OVER (PARTITION BY token) AS share
    FROM state_tokens WHERE topic_id IS NOT NULL AND token <> '' GROUP BY token, topic_id
), uses AS (
    SELECT document_id, unnest(words) AS token FROM (SELECT DISTINCT ON (document_id) * FROM incoming_documents)
), known AS (
    SELECT *, count(*) OVER (PARTITION BY document_id) AS n_known FROM uses WHERE token IN (SELECT token FROM shares)
)
SELECT document_id, topic_id, n_known, sum(share) / n_known AS weight
FROM known JOIN shares USING (token) GROUP BY document_id, topic_id, n_known
