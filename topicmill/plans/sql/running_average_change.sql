-- How far each state moves the running average of the mixes.
WITH shares AS (
    SELECT state_id, document_id, topic_id, count(*) / sum(count(*)) OVER (PARTITION BY state_id, document_id) AS share
    FROM state_tokens WHERE document_id IS NOT NULL GROUP BY state_id, document_id, topic_id
    QUALIFY topic_id IS NOT NULL
), sums AS (
    SELECT step.state_id, document_id, topic_id, sum(share) AS with_state,
           sum(if(shares.state_id < step.state_id, share, 0)) AS without_state
    FROM (SELECT DISTINCT state_id, document_id FROM shares) step JOIN shares USING (document_id)
    WHERE shares.state_id <= step.state_id GROUP BY ALL
), differences AS (
    SELECT state_id, document_id,
           abs(with_state / sum(with_state) OVER mix - without_state / sum(without_state) OVER mix) AS difference
    FROM sums WINDOW mix AS (PARTITION BY state_id, document_id) QUALIFY sum(without_state) OVER mix > 0
), changes AS (
    SELECT state_id, document_id, sum(difference) / 2 AS change FROM differences GROUP BY ALL
)
SELECT state_id, count(*) AS n_documents, if(avg(change) < 1e-9, 0, avg(change)) AS mean_change,
       if(max(change) < 1e-9, 0, max(change)) AS max_change
FROM changes GROUP BY state_id
