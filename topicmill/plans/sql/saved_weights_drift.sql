-- The distance from each exported mix to the document's current one.
WITH mixes AS (
    SELECT document_id, topic_id, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY document_id) AS weight
    FROM state_tokens WHERE document_id IS NOT NULL AND topic_id IS NOT NULL GROUP BY document_id, topic_id
), saved AS (
    SELECT bundle_id, document_id, topic_id,
           sum(weight) / sum(sum(weight)) OVER (PARTITION BY bundle_id, document_id) AS earlier
    FROM saved_document_weights
    WHERE document_id IN (SELECT document_id FROM mixes) AND topic_id IS NOT NULL AND isfinite(weight) AND weight > 0
    GROUP BY bundle_id, document_id, topic_id
), today AS (
    SELECT * FROM mixes JOIN (SELECT DISTINCT bundle_id, document_id FROM saved) USING (document_id)
), drift AS (
    SELECT bundle_id, document_id, sum(abs(coalesce(earlier, 0) - coalesce(weight, 0))) / 2 AS distance,
           count(*) FILTER (earlier IS NULL) AS n_gained, count(*) FILTER (weight IS NULL) AS n_lost
    FROM saved FULL JOIN today USING (bundle_id, document_id, topic_id) GROUP BY ALL
)
SELECT * REPLACE (if(distance < 1e-9, 0, distance) AS distance) FROM drift
