-- Rows per document and topic in the mean listed state.
SELECT document_id, topic_id, count(*) / (SELECT count(*) FROM sampler_states) AS n_z
FROM state_tokens JOIN sampler_states USING (state_id)
WHERE document_id IS NOT NULL AND topic_id IS NOT NULL GROUP BY document_id, topic_id
