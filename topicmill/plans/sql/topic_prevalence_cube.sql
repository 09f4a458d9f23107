-- Mean averaged weights by party and decade, with subtotals.
WITH shares AS (
    SELECT state_id, document_id, topic_id, count(*) / sum(count(*)) OVER (PARTITION BY state_id, document_id) AS share
    FROM state_tokens WHERE document_id IS NOT NULL GROUP BY state_id, document_id, topic_id
), averaged AS (
    SELECT document_id, topic_id, sum(share) / sum(sum(share)) OVER (PARTITION BY document_id) AS weight
    FROM shares WHERE topic_id IS NOT NULL GROUP BY document_id, topic_id
), described AS (
    SELECT *, (floor(year(spoken_on) / 10) * 10)::INTEGER AS decade
    FROM averaged LEFT JOIN document_index USING (document_id)
), grouped AS (
    SELECT 'party_decade' AS breakdown, party, decade, document_id, topic_id, weight FROM described
    UNION ALL SELECT 'party', party, NULL, document_id, topic_id, weight FROM described
    UNION ALL SELECT 'decade', NULL, decade, document_id, topic_id, weight FROM described
    UNION ALL SELECT 'all', NULL, NULL, document_id, topic_id, weight FROM described
), sized AS (
    SELECT *, count(DISTINCT document_id) OVER (PARTITION BY breakdown, party, decade) AS n_documents FROM grouped
)
SELECT breakdown, party, decade, topic_id, n_documents, sum(weight) / n_documents AS mean_weight
FROM sized GROUP BY breakdown, party, decade, topic_id, n_documents
