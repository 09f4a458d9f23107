-- Averaged weight, pooled weight and mean count of every topic and word.
WITH listed AS (
    SELECT * FROM state_tokens WHERE state_id IN (SELECT state_id FROM sampler_states)
), shares AS (
    SELECT state_id, topic_id, token_id, count(*) / sum(count(*)) OVER (PARTITION BY state_id, topic_id) AS share
    FROM listed WHERE topic_id IS NOT NULL GROUP BY state_id, topic_id, token_id
), averaged AS (
    SELECT topic_id, token_id, sum(share) / sum(sum(share)) OVER (PARTITION BY topic_id) AS weight
    FROM shares WHERE token_id IS NOT NULL GROUP BY topic_id, token_id
), together AS (
    SELECT topic_id, token_id, count(*) / sum(count(*)) OVER (PARTITION BY topic_id) AS pooled,
           count(*) / (SELECT count(*) FROM sampler_states) AS n_z
    FROM listed GROUP BY topic_id, token_id
)
SELECT topic_id, token_id, weight AS averaged, pooled, n_z FROM averaged JOIN together USING (topic_id, token_id)
