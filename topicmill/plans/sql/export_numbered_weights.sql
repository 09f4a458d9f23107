-- Averaged topic-word weights, numbered in key order.
WITH shares AS (
    SELECT state_id, topic_id, token_id, count(*) / sum(count(*)) OVER (PARTITION BY state_id, topic_id) AS share
    FROM state_tokens WHERE topic_id IS NOT NULL GROUP BY state_id, topic_id, token_id
), averaged AS (
    SELECT topic_id, token_id, sum(share) / sum(sum(share)) OVER (PARTITION BY topic_id) AS weight
    FROM shares WHERE token_id IS NOT NULL GROUP BY topic_id, token_id
)
SELECT row_number() OVER (ORDER BY topic_id, token_id) - 1 AS ordinal, * FROM averaged
