-- The 500 heaviest words of each topic as one text.
WITH shares AS (
    SELECT state_id, topic_id, token_id, count(*) / sum(count(*)) OVER (PARTITION BY state_id, topic_id) AS share
    FROM state_tokens WHERE topic_id IS NOT NULL GROUP BY state_id, topic_id, token_id
), averaged AS (
    SELECT topic_id, token_id, sum(share) / sum(sum(share)) OVER (PARTITION BY topic_id) AS weight
    FROM shares WHERE token_id IS NOT NULL GROUP BY topic_id, token_id
), words AS (
    SELECT token_id, first(token ORDER BY state_id, row_id) AS token
    FROM state_tokens WHERE token_id IS NOT NULL GROUP BY token_id
), ranked AS (
    SELECT *, (row_number() OVER (PARTITION BY topic_id ORDER BY round(weight, 12) DESC, token_id))::INTEGER AS rank
    FROM averaged JOIN words USING (token_id)
)
SELECT topic_id, string_agg(coalesce(token, ''), ' ' ORDER BY rank) AS tokens, 0::DOUBLE AS alpha
FROM ranked WHERE rank <= 500 GROUP BY topic_id
