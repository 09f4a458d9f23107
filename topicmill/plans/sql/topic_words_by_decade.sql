-- Each topic's top 20 words per decade, with their rank a decade earlier.
WITH words AS (
    SELECT token_id, first(token ORDER BY state_id, row_id) AS token
    FROM state_tokens WHERE token_id IS NOT NULL GROUP BY token_id
), decades AS (
    SELECT document_id, (floor(year(spoken_on) / 10) * 10)::INTEGER AS decade
    FROM document_index WHERE spoken_on IS NOT NULL
), ranked AS (
    SELECT topic_id, decade, token_id, count(*) / sum(count(*)) OVER (PARTITION BY topic_id, decade) AS weight,
           (row_number() OVER (PARTITION BY topic_id, decade ORDER BY count(*) DESC, token_id))::INTEGER AS rank
    FROM state_tokens JOIN decades USING (document_id)
    WHERE topic_id IS NOT NULL AND token_id IS NOT NULL GROUP BY topic_id, decade, token_id
)
SELECT a.topic_id, a.decade, a.rank, a.token_id, token, a.weight, b.rank AS previous_rank
FROM ranked a JOIN words USING (token_id)
LEFT JOIN ranked b ON a.topic_id = b.topic_id AND a.token_id = b.token_id AND b.decade = a.decade - 10
WHERE a.rank <= 20
