-- Each document's averaged mix by theme.
WITH shares AS (
    SELECT state_id, document_id, topic_id, count(*) / sum(count(*)) OVER (PARTITION BY state_id, document_id) AS share
    FROM state_tokens WHERE document_id IS NOT NULL GROUP BY state_id, document_id, topic_id
), averaged AS (
    SELECT document_id, topic_id, sum(share) / sum(sum(share)) OVER (PARTITION BY document_id) AS weight
    FROM shares WHERE topic_id IS NOT NULL GROUP BY document_id, topic_id
), themes AS (
    SELECT topic_id, theme, count(*) OVER (PARTITION BY topic_id) AS n_themes
    FROM (SELECT DISTINCT topic_id, lower(trim(theme, ' ')) AS theme FROM topic_themes) WHERE theme <> ''
)
SELECT document_id, coalesce(theme, 'unassigned') AS theme, sum(weight / coalesce(n_themes, 1)) AS weight
FROM averaged LEFT JOIN themes USING (topic_id) GROUP BY ALL
