-- Every occurrence of a searched word with five positions to either side.
WITH corpus AS (
    SELECT * FROM state_tokens WHERE document_id IS NOT NULL AND pos IS NOT NULL AND token IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY document_id, pos ORDER BY state_id, row_id) = 1
), hits AS (
    SELECT DISTINCT search_id, document_id, pos, token, topic_id
    FROM corpus JOIN search_terms ON lower(token) = lower(word)
)
SELECT search_id, hit.document_id, hit.pos, hit.token, hit.topic_id,
       coalesce(string_agg(corpus.token, ' ' ORDER BY step) FILTER (step < 0), '') AS left_text,
       coalesce(string_agg(corpus.token, ' ' ORDER BY step) FILTER (step > 0), '') AS right_text
FROM (SELECT *, unnest(range(-5, 6)) AS step FROM hits) hit
JOIN corpus ON corpus.document_id = hit.document_id AND corpus.pos = hit.pos::HUGEINT + step GROUP BY ALL
