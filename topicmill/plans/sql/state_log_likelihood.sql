-- The joint log-likelihood of words and topics in each state.
WITH used AS (
    SELECT *, count(DISTINCT token_id) OVER (PARTITION BY state_id) AS n_words
    FROM state_tokens JOIN sampler_states USING (state_id)
    WHERE isfinite(alpha) AND alpha > 0 AND isfinite(beta) AND beta > 0
      AND document_id IS NOT NULL AND token_id IS NOT NULL AND topic_id >= 0 AND topic_id < n_topics
), document_terms AS (
    SELECT state_id, lgamma(n_topics * alpha) - lgamma(count(*) + n_topics * alpha) AS term
    FROM used GROUP BY state_id, n_topics, alpha, document_id
    UNION ALL
    SELECT state_id, lgamma(count(*) + alpha) - lgamma(alpha) FROM used GROUP BY state_id, alpha, document_id, topic_id
), topic_terms AS (
    SELECT state_id, lgamma(n_words * beta) - lgamma(count(*) + n_words * beta) AS term
    FROM used GROUP BY state_id, n_words, beta, topic_id
    UNION ALL
    SELECT state_id, lgamma(count(*) + beta) - lgamma(beta) FROM used GROUP BY state_id, beta, topic_id, token_id
)
SELECT *, (document_part + topic_part) / n_tokens AS per_token
FROM (SELECT state_id, count(*) AS n_tokens FROM used GROUP BY state_id)
JOIN (SELECT state_id, sum(term) AS document_part FROM document_terms GROUP BY state_id) USING (state_id)
JOIN (SELECT state_id, sum(term) AS topic_part FROM topic_terms GROUP BY state_id) USING (state_id)
