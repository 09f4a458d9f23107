-- Each document's two leading topics and its effective number of topics.
WITH mixes AS (
    SELECT document_id, topic_id, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY document_id) AS weight
    FROM state_tokens WHERE document_id IS NOT NULL AND topic_id IS NOT NULL GROUP BY document_id, topic_id
), ordered AS (
    SELECT document_id, list(topic_id ORDER BY n DESC, topic_id) AS topics, list(weight ORDER BY n DESC) AS weights,
           exp(-sum(weight * ln(weight))) AS effective_topics
    FROM mixes GROUP BY document_id
)
SELECT document_id, len(topics) AS n_topics, topics[1] AS first_topic, weights[1] AS first_weight,
       topics[2] AS second_topic, weights[2] AS second_weight, effective_topics
FROM ordered
