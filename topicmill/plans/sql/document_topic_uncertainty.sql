-- Mean and spread of each document's weights over the settled states that have it.
WITH weights AS (
    SELECT state_id, document_id, topic_id, count(*) / sum(count(*)) OVER (PARTITION BY state_id, document_id) AS w
    FROM state_tokens JOIN sampler_states USING (state_id)
    WHERE NOT burn_in AND document_id IS NOT NULL AND topic_id IS NOT NULL GROUP BY state_id, document_id, topic_id
), dense AS (
    SELECT document_id, topic_id, coalesce(w, 0) AS weight
    FROM (SELECT DISTINCT state_id, document_id FROM weights)
    JOIN (SELECT DISTINCT document_id, topic_id FROM weights) USING (document_id)
    LEFT JOIN weights USING (state_id, document_id, topic_id)
)
SELECT document_id, topic_id, count(*) AS n_states, avg(weight) AS mean_weight, min(weight) AS min_weight,
       max(weight) AS max_weight, stddev_samp(weight) AS sd_weight
FROM dense GROUP BY ALL
