-- The top 500 words of every saved topic.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY model_id, topic_id ORDER BY weight DESC, token_id) AS rank
    FROM saved_topic_weights WHERE topic_id IS NOT NULL AND token_id IS NOT NULL AND isfinite(weight)
)
SELECT model_id, topic_id, string_agg(coalesce(token, ''), ' ' ORDER BY rank) AS tokens, 0::DOUBLE AS alpha
FROM ranked LEFT JOIN saved_dictionary USING (token_id) WHERE rank <= 500 GROUP BY model_id, topic_id
