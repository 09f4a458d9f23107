-- Quality measures per topic.
WITH used AS (
    SELECT * FROM state_tokens WHERE document_id IS NOT NULL AND token_id IS NOT NULL AND topic_id IS NOT NULL
), word_cells AS (
    SELECT topic_id, count(*) / sum(count(*)) OVER () AS share,
           count(*) / sum(count(*)) OVER (PARTITION BY topic_id) AS p,
           sum(count(*)) OVER (PARTITION BY token_id) / sum(count(*)) OVER () AS q
    FROM used GROUP BY topic_id, token_id
), document_cells AS (
    SELECT topic_id, count(*) / sum(count(*)) OVER (PARTITION BY topic_id) AS r,
           row_number() OVER (PARTITION BY document_id ORDER BY count(*) DESC, topic_id) AS place
    FROM used GROUP BY topic_id, document_id
), by_words AS (
    SELECT topic_id, sum(share) AS token_share, count(*) AS n_words, 1 / sum(p * p) AS effective_words,
           sum(p * ln(p / q)) AS corpus_divergence
    FROM word_cells GROUP BY topic_id
), by_documents AS (
    SELECT topic_id, count(*) AS n_documents, -sum(r * ln(r)) AS document_entropy,
           count(*) FILTER (place = 1) AS n_dominated
    FROM document_cells GROUP BY topic_id
)
SELECT topic_id, token_share, n_words, n_documents, effective_words, corpus_divergence, document_entropy, n_dominated
FROM by_words JOIN by_documents USING (topic_id)
