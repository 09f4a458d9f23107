-- Each topic's mean averaged weight per year and over five years.
WITH shares AS (
    SELECT state_id, document_id, topic_id, count(*) / sum(count(*)) OVER (PARTITION BY state_id, document_id) AS share
    FROM state_tokens WHERE document_id IS NOT NULL GROUP BY state_id, document_id, topic_id
), averaged AS (
    SELECT document_id, topic_id, sum(share) / sum(sum(share)) OVER (PARTITION BY document_id) AS weight
    FROM shares WHERE topic_id IS NOT NULL GROUP BY document_id, topic_id
), dated AS (
    SELECT *, year(spoken_on)::INTEGER AS year FROM averaged JOIN document_index USING (document_id)
    WHERE spoken_on IS NOT NULL
), dense AS (
    SELECT year, topic_id, coalesce(weight, 0) AS w
    FROM (SELECT DISTINCT document_id, year FROM dated) CROSS JOIN (SELECT DISTINCT topic_id FROM dated)
    LEFT JOIN averaged USING (document_id, topic_id)
)
SELECT centre.year, topic_id, count(*) FILTER (dense.year = centre.year) AS n_documents,
       avg(w) FILTER (dense.year = centre.year) AS mean_weight, avg(w) AS smoothed_weight
FROM (SELECT DISTINCT year FROM dated) centre JOIN dense ON abs(dense.year - centre.year) <= 2 GROUP BY ALL
