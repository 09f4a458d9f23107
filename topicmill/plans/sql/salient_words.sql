-- Distinctiveness and saliency of every word.
WITH words AS (
    SELECT token_id, first(token ORDER BY state_id, row_id) AS token
    FROM state_tokens WHERE token_id IS NOT NULL GROUP BY token_id
), cells AS (
    SELECT topic_id, token_id, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY token_id) AS p,
           sum(count(*)) OVER (PARTITION BY topic_id) / sum(count(*)) OVER () AS q
    FROM state_tokens WHERE topic_id IS NOT NULL AND token_id IS NOT NULL GROUP BY topic_id, token_id
), scored AS (
    SELECT token_id, sum(n)::BIGINT AS n, count(*) AS n_topics,
           first(topic_id ORDER BY cells.n DESC, topic_id) AS main_topic,
           if(sum(p * ln(p / q)) < 1e-9, 0, sum(p * ln(p / q))) AS distinctiveness
    FROM cells GROUP BY token_id
)
SELECT token_id, token, n, n_topics, main_topic, distinctiveness, distinctiveness * n / sum(n) OVER () AS saliency
FROM scored JOIN words USING (token_id)
