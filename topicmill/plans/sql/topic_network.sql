-- Topics that are prominent in the same documents.
WITH mixes AS (
    SELECT document_id, topic_id, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY document_id) AS weight
    FROM state_tokens WHERE document_id IS NOT NULL AND topic_id IS NOT NULL GROUP BY document_id, topic_id
), dense AS (
    SELECT document_id, topic_id, coalesce(weight, 0) AS w
    FROM (SELECT DISTINCT topic_id FROM mixes) CROSS JOIN (SELECT DISTINCT document_id FROM mixes)
    LEFT JOIN mixes USING (document_id, topic_id)
), pairs AS (
    SELECT a.topic_id AS topic_a, b.topic_id AS topic_b, count(*) FILTER (a.w >= 0.1 AND b.w >= 0.1) AS n_documents,
           n_documents / count(*) FILTER (a.w >= 0.1 OR b.w >= 0.1) AS jaccard,
           CASE WHEN min(a.w) < max(a.w) AND min(b.w) < max(b.w) THEN corr(a.w, b.w) END AS correlation
    FROM dense a JOIN dense b USING (document_id) WHERE a.topic_id < b.topic_id GROUP BY a.topic_id, b.topic_id
)
SELECT * REPLACE (if(abs(correlation) < 1e-9, 0, correlation) AS correlation) FROM pairs WHERE n_documents > 0
