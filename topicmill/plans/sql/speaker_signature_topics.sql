-- Each speaker's three topics with the highest lift.
WITH cells AS (
    SELECT speaker_id, topic_id, count(*) AS n, count(DISTINCT document_id) AS n_documents,
           sum(count(*)) OVER (PARTITION BY speaker_id) AS speaker_rows, n / speaker_rows AS share,
           share / (sum(count(*)) OVER (PARTITION BY topic_id) / sum(count(*)) OVER ()) AS lift
    FROM state_tokens JOIN document_index USING (document_id)
    WHERE topic_id IS NOT NULL AND speaker_id IS NOT NULL GROUP BY speaker_id, topic_id
)
SELECT speaker_id,
       (row_number() OVER (PARTITION BY speaker_id ORDER BY round(lift, 9) DESC, topic_id))::INTEGER AS rank,
       topic_id, n_documents, share, lift
FROM cells WHERE n_documents >= 2 AND 20 * n >= speaker_rows QUALIFY rank <= 3
