-- The 20 documents under whose topics each search is most probable.
WITH used AS (
    SELECT document_id, topic_id, lower(token) AS word
    FROM state_tokens WHERE document_id IS NOT NULL AND topic_id IS NOT NULL AND token IS NOT NULL
), mixes AS (
    SELECT document_id, topic_id, count(*) / sum(count(*)) OVER (PARTITION BY document_id) AS weight,
           sum(count(*)) OVER (PARTITION BY topic_id) + 0.01 * (SELECT count(DISTINCT word) FROM used) AS divisor
    FROM used GROUP BY document_id, topic_id
), terms AS (
    SELECT DISTINCT search_id, lower(word) AS word FROM search_terms WHERE lower(word) IN (SELECT word FROM used)
), probabilities AS (
    SELECT search_id, word, document_id, sum(weight * (coalesce(n, 0) + 0.01) / divisor) AS probability
    FROM terms CROSS JOIN mixes
    LEFT JOIN (SELECT word, topic_id, count(*) AS n FROM used GROUP BY ALL) USING (word, topic_id) GROUP BY ALL
), scores AS (
    SELECT search_id, document_id, sum(ln(probability)) AS score FROM probabilities GROUP BY ALL
)
SELECT search_id,
       (row_number() OVER (PARTITION BY search_id ORDER BY round(score, 9) DESC, document_id))::INTEGER AS rank,
       document_id, score
FROM scores QUALIFY rank <= 20
