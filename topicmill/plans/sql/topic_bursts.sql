-- Runs of quarters in which a topic has twice its usual share.
WITH cells AS (
    SELECT topic_id, quarter, count(*) AS n, count(DISTINCT document_id) AS documents,
           sum(count(*)) OVER (PARTITION BY quarter) AS quarter_rows,
           sum(count(*)) OVER (PARTITION BY topic_id) AS topic_rows, sum(count(*)) OVER () AS all_rows
    FROM state_tokens
    JOIN (SELECT document_id, date_trunc('quarter', spoken_on)::DATE AS quarter FROM document_index) USING (document_id)
    WHERE topic_id IS NOT NULL AND quarter IS NOT NULL GROUP BY topic_id, quarter
), high AS (
    SELECT *, quarter - to_months(3 * row_number() OVER (PARTITION BY topic_id ORDER BY quarter)) AS run
    FROM cells WHERE n * all_rows >= 2 * topic_rows * quarter_rows AND documents >= 2
)
SELECT topic_id, min(quarter) AS first_quarter, count(*)::INTEGER AS n_quarters, sum(documents)::BIGINT AS n_documents,
       sum(n) / sum(quarter_rows) / (topic_rows / all_rows) AS lift
FROM high GROUP BY topic_id, run, topic_rows, all_rows
