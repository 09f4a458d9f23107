-- Count, total and weight per topic and word in each state.
SELECT state_id, topic_id, token_id, count(*) AS n,
       (sum(count(*)) OVER (PARTITION BY state_id, topic_id))::BIGINT AS total, n / total AS weight
FROM state_tokens WHERE topic_id IS NOT NULL GROUP BY state_id, topic_id, token_id
QUALIFY token_id IS NOT NULL
