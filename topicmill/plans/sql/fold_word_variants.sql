-- Topic-word weights by trimmed, lower-cased, composed word.
WITH folded AS (
    SELECT topic_id, token_id, nfc_normalize(lower(trim(token, ' '))) AS word FROM state_tokens
)
SELECT topic_id, word, count(*) AS n, count(DISTINCT token_id) AS n_ids,
       count(*) / sum(count(*)) OVER (PARTITION BY topic_id) AS weight
FROM folded WHERE topic_id IS NOT NULL AND word <> '' GROUP BY topic_id, word
