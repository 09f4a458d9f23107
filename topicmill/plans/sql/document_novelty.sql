-- Each dated document's mean divergence from those of the year before it and of the year after, pair by pair.
WITH used AS (
    SELECT document_id, spoken_on, topic_id FROM state_tokens JOIN document_index USING (document_id)
    WHERE topic_id IS NOT NULL AND spoken_on IS NOT NULL
), topics AS (
    SELECT DISTINCT topic_id FROM used
), shares AS (
    SELECT document_id, topic_id, count(*) / sum(count(*)) OVER (PARTITION BY document_id) AS share
    FROM used GROUP BY document_id, topic_id
), mixes AS (
    SELECT document_id, spoken_on, topic_id, 0.99 * coalesce(share, 0) + 0.01 / (SELECT count(*) FROM topics) AS p
    FROM (SELECT * FROM (SELECT DISTINCT document_id, spoken_on FROM used), topics)
    LEFT JOIN shares USING (document_id, topic_id)
), pairs AS (
    SELECT a.document_id, b.document_id AS other, b.spoken_on - a.spoken_on AS gap, sum(a.p * log2(a.p / b.p)) AS bits
    FROM mixes a JOIN mixes b USING (topic_id) WHERE abs(gap) <= 365 GROUP BY ALL
), means AS (
    SELECT document_id, count(*) FILTER (gap < 0) AS n_before, count(*) FILTER (gap > 0) AS n_after,
           avg(bits) FILTER (gap < 0) AS past, avg(bits) FILTER (gap > 0) AS future
    FROM pairs GROUP BY document_id
)
SELECT document_id, n_before, n_after, if(abs(past) < 1e-9, 0, past) AS novelty,
       if(abs(future) < 1e-9, 0, future) AS transience, if(abs(past - future) < 1e-9, 0, past - future) AS resonance
FROM means
