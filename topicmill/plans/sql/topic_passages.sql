-- Runs of at least five consecutive positions with one topic.
WITH kept AS (
    SELECT * FROM state_tokens WHERE document_id IS NOT NULL AND pos IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY state_id, document_id, pos ORDER BY row_id) = 1
), runs AS (
    SELECT *, pos::HUGEINT - row_number() OVER (PARTITION BY state_id, document_id, topic_id ORDER BY pos) AS run
    FROM kept WHERE topic_id IS NOT NULL
)
SELECT state_id, document_id, min(pos) AS first_pos, max(pos) AS last_pos, topic_id
FROM runs GROUP BY state_id, document_id, topic_id, run HAVING count(*) >= 5
