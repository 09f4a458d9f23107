-- Documents, words and unknown words in sliding weeks.
WITH documents AS (
    SELECT DISTINCT ON (document_id) document_id, words, make_timestamp(epoch_us(published_at))::DATE AS day,
           epoch_us(received_at) - epoch_us(published_at) > 48 * 3600 * 1000000::BIGINT AS late
    FROM incoming_documents WHERE published_at IS NOT NULL
), counted AS (
    SELECT document_id, count(*) AS n,
           count(*) FILTER (word NOT IN (SELECT token FROM saved_dictionary WHERE token IS NOT NULL)) AS missing
    FROM (SELECT document_id, unnest(words) AS word FROM documents WHERE NOT late) WHERE word <> '' GROUP BY ALL
)
SELECT day - back::INTEGER AS window_start, count(*) FILTER (NOT late) AS n_documents, count(*) FILTER (late) AS n_late,
       coalesce(sum(n), 0)::BIGINT AS n_words, coalesce(sum(missing), 0)::BIGINT AS n_unknown,
       n_unknown / nullif(n_words, 0) AS unknown_share
FROM (SELECT *, unnest(range(7)) AS back FROM documents) LEFT JOIN counted USING (document_id) GROUP BY window_start
