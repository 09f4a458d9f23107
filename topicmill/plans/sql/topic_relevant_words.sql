-- Each topic's 30 most relevant words.
WITH topic_words AS (
    SELECT topic_id, token_id, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY topic_id) AS weight
    FROM state_tokens WHERE topic_id IS NOT NULL AND token_id IS NOT NULL GROUP BY topic_id, token_id
), words AS (
    SELECT token_id, first(token ORDER BY state_id, row_id) AS token
    FROM state_tokens WHERE token_id IS NOT NULL GROUP BY token_id
), scored AS (
    SELECT topic_id, token_id, sum(n) OVER (PARTITION BY token_id) / sum(n) OVER () AS q,
           0.6 * ln(weight) + 0.4 * ln(weight / q) AS relevance,
           weight / sum(weight) OVER (PARTITION BY token_id) AS exclusivity
    FROM topic_words
)
SELECT topic_id,
       (row_number() OVER (PARTITION BY topic_id ORDER BY round(relevance, 9) DESC, token_id))::INTEGER AS rank,
       token_id, token, relevance, exclusivity
FROM scored JOIN words USING (token_id) QUALIFY rank <= 30
