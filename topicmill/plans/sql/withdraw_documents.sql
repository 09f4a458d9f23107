-- The topic-word table of the listed states as if they had never held the documents that the index lacks.
WITH marked AS (
    SELECT state_id, topic_id, token_id, t.document_id IS NOT NULL AND i.document_id IS NULL AS withdrawn
    FROM state_tokens t SEMI JOIN sampler_states USING (state_id) LEFT JOIN document_index i USING (document_id)
), shares AS (
    SELECT topic_id, token_id, withdrawn, count(*) AS n,
           count(*) / sum(count(*)) OVER (PARTITION BY state_id, topic_id, withdrawn) AS share
    FROM marked GROUP BY state_id, topic_id, token_id, withdrawn
), pairs AS (
    SELECT topic_id, token_id, coalesce(sum(n) FILTER (withdrawn), 0)::BIGINT AS n_removed,
           sum(share) FILTER (NOT withdrawn) AS summed, sum(n) FILTER (NOT withdrawn) AS remaining
    FROM shares WHERE topic_id IS NOT NULL AND token_id IS NOT NULL GROUP BY topic_id, token_id
)
SELECT topic_id, token_id, n_removed, summed / sum(summed) OVER (PARTITION BY topic_id) AS weight,
       remaining / (SELECT count(*) FROM sampler_states) AS n_z
FROM pairs
