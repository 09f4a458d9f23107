-- Topic-word weights of each state from 0.001 up, by fresh word number.
WITH types AS (
    SELECT state_id, row_number() OVER (PARTITION BY state_id ORDER BY min(row_id)) - 1 AS type_id, token
    FROM state_tokens WHERE token IS NOT NULL GROUP BY state_id, token
)
SELECT state_id, topic_id, type_id, count(*) / sum(count(*)) OVER (PARTITION BY state_id, topic_id) AS weight
FROM state_tokens JOIN types USING (state_id, token) WHERE topic_id IS NOT NULL GROUP BY state_id, topic_id, type_id
QUALIFY weight >= 0.001
