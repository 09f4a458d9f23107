-- The six tables of a bundle, made from the states after burn-in. An empty word reads back as null.
WITH used AS (
    SELECT * FROM state_tokens WHERE state_id IN (SELECT state_id FROM sampler_states WHERE NOT burn_in)
), pairs AS (
    SELECT 'document_topic' AS matrix, state_id, document_id AS key_a, topic_id AS key_b FROM used
    UNION ALL SELECT 'topic_type', state_id, topic_id, token_id FROM used
), shares AS (
    SELECT matrix, key_a, key_b, count(*) AS n,
           count(*) / sum(count(*)) OVER (PARTITION BY matrix, state_id, key_a) AS share
    FROM pairs GROUP BY matrix, state_id, key_a, key_b
), cells AS (
    SELECT matrix, key_a, key_b, sum(share) / sum(sum(share)) OVER (PARTITION BY matrix, key_a) AS weight,
           sum(n) / (SELECT count(*) FROM sampler_states WHERE NOT burn_in) AS n_z
    FROM shares WHERE key_a IS NOT NULL AND key_b IS NOT NULL GROUP BY matrix, key_a, key_b
), words AS (
    SELECT token_id, first(token ORDER BY state_id, row_id) AS token
    FROM used WHERE token_id IS NOT NULL GROUP BY token_id
), ranked AS (
    SELECT key_a, token, row_number() OVER (PARTITION BY key_a ORDER BY round(weight, 12) DESC, key_b) AS rank
    FROM cells JOIN words ON token_id = key_b WHERE matrix = 'topic_type'
)
SELECT matrix || '_weights' AS table_name, key_a, key_b, weight AS value, NULL::VARCHAR AS text FROM cells
UNION ALL
SELECT matrix || '_sufficient_statistics', key_a, key_b, n_z, NULL FROM cells
UNION ALL
SELECT 'dictionary', token_id, NULL, 0, nullif(token, '') FROM words
UNION ALL
SELECT 'top_types_per_topic', key_a, NULL, 0, string_agg(coalesce(token, ''), ' ' ORDER BY rank)
FROM ranked WHERE rank <= 500 GROUP BY key_a
