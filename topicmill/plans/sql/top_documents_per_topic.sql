-- Each topic's 50 heaviest documents of at least 20 positions.
WITH mixes AS (
    SELECT document_id, topic_id, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY document_id) AS weight
    FROM state_tokens WHERE document_id IS NOT NULL AND topic_id IS NOT NULL GROUP BY document_id, topic_id
), long_enough AS (
    SELECT document_id FROM state_tokens WHERE topic_id IS NOT NULL GROUP BY ALL HAVING count(DISTINCT pos) >= 20
)
SELECT topic_id, (row_number() OVER (PARTITION BY topic_id ORDER BY weight DESC, document_id))::INTEGER AS rank,
       document_id, weight, title, spoken_on
FROM mixes JOIN long_enough USING (document_id) LEFT JOIN document_index USING (document_id) QUALIFY rank <= 50
