-- Rows per topic and word in the mean listed state.
SELECT topic_id, token_id, count(*) / (SELECT count(*) FROM sampler_states) AS n_z
FROM state_tokens JOIN sampler_states USING (state_id)
WHERE topic_id IS NOT NULL AND token_id IS NOT NULL GROUP BY topic_id, token_id
