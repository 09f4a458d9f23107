-- Each topic's 20 most frequent phrases of two and of three words.
WITH kept AS (
    SELECT * FROM state_tokens WHERE document_id IS NOT NULL AND pos IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY state_id, document_id, pos ORDER BY row_id) = 1
), words AS (
    SELECT state_id, document_id, topic_id, pos::HUGEINT AS pos, token FROM kept WHERE token <> ''
), twos AS (
    SELECT state_id, document_id, topic_id, b.pos, a.token || ' ' || b.token AS phrase
    FROM words a JOIN words b USING (state_id, document_id, topic_id) WHERE b.pos = a.pos + 1
), phrases AS (
    SELECT topic_id, 2 AS n_words, phrase FROM twos
    UNION ALL
    SELECT topic_id, 3, phrase || ' ' || token
    FROM twos JOIN words USING (state_id, document_id, topic_id) WHERE words.pos = twos.pos + 1
)
SELECT topic_id, n_words,
       (row_number() OVER (PARTITION BY topic_id, n_words ORDER BY count(*) DESC, phrase))::INTEGER AS rank,
       phrase, count(*) AS n
FROM phrases GROUP BY topic_id, n_words, phrase QUALIFY rank <= 20
