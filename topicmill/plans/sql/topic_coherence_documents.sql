-- How often each topic's top ten words share documents.
WITH top_words AS (
    SELECT topic_id, token_id, row_number() OVER (PARTITION BY topic_id ORDER BY count(*) DESC, token_id) AS rank
    FROM state_tokens WHERE topic_id IS NOT NULL AND token_id IS NOT NULL GROUP BY topic_id, token_id
    QUALIFY rank <= 10
), holders AS (
    SELECT token_id, list(DISTINCT document_id) AS documents
    FROM state_tokens WHERE document_id IS NOT NULL GROUP BY token_id
), placed AS (
    SELECT topic_id, rank, coalesce(documents, []) AS documents FROM top_words LEFT JOIN holders USING (token_id)
), scores AS (
    SELECT topic_id, ln((len(list_intersect(x.documents, y.documents)) + 1) / len(x.documents)) AS score
    FROM placed x JOIN placed y USING (topic_id) WHERE x.rank < y.rank AND len(x.documents) > 0
)
SELECT topic_id, count(score) AS n_pairs, if(abs(avg(score)) < 1e-9, 0, avg(score)) AS coherence
FROM (SELECT DISTINCT topic_id FROM top_words) LEFT JOIN scores USING (topic_id) GROUP BY topic_id
