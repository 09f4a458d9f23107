-- Averaged weights and mean counts of all listed states at once.
WITH listed AS (
    SELECT * FROM state_tokens WHERE state_id IN (SELECT state_id FROM sampler_states)
), pairs AS (
    SELECT 'document_topic' AS table_name, state_id, document_id AS key_a, topic_id AS key_b FROM listed
    UNION ALL SELECT 'topic_token', state_id, topic_id, token_id FROM listed
), shares AS (
    SELECT table_name, key_a, key_b, count(*) AS n,
           count(*) / sum(count(*)) OVER (PARTITION BY table_name, state_id, key_a) AS share
    FROM pairs GROUP BY table_name, state_id, key_a, key_b
)
SELECT table_name, key_a, key_b, sum(share) / sum(sum(share)) OVER (PARTITION BY table_name, key_a) AS weight,
       sum(n) / (SELECT count(*) FROM sampler_states) AS n_z
FROM shares WHERE key_a IS NOT NULL AND key_b IS NOT NULL GROUP BY table_name, key_a, key_b
