-- Saved topic weights with their words.
SELECT model_id, topic_id, token_id, weight, coalesce(token, '') AS token
FROM saved_topic_weights LEFT JOIN saved_dictionary USING (token_id)
