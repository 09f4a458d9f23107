-- Jensen-Shannon divergence and cosine of every two topics.
WITH topic_words AS (
    SELECT topic_id, token_id, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY topic_id) AS weight
    FROM state_tokens WHERE topic_id IS NOT NULL AND token_id IS NOT NULL GROUP BY topic_id, token_id
), dense AS (
    SELECT topic_id, token_id, coalesce(weight, 0) AS p
    FROM (SELECT DISTINCT topic_id FROM topic_words) CROSS JOIN (SELECT DISTINCT token_id FROM topic_words)
    LEFT JOIN topic_words USING (topic_id, token_id)
), pairs AS (
    SELECT a.topic_id AS topic_a, b.topic_id AS topic_b,
           sum(if(a.p > 0, a.p * log2(2 * a.p / (a.p + b.p)), 0)
               + if(b.p > 0, b.p * log2(2 * b.p / (a.p + b.p)), 0)) / 2 AS js_divergence,
           sum(a.p * b.p) / sqrt(sum(a.p * a.p) * sum(b.p * b.p)) AS cosine,
           count(*) FILTER (a.p > 0 AND b.p > 0) AS n_shared
    FROM dense a JOIN dense b USING (token_id) WHERE a.topic_id < b.topic_id GROUP BY ALL
)
SELECT * REPLACE (if(js_divergence < 1e-9, 0, js_divergence) AS js_divergence) FROM pairs
