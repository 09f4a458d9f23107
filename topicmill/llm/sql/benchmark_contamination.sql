WITH texts AS (
    SELECT doc_id AS id, true AS is_document, text FROM documents UNION ALL SELECT item_id, false, text FROM benchmark
), split AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, id, is_document, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), placed AS (
    SELECT row_no, id, is_document, len(words) AS n_words, unnest(words) AS word, unnest(range(len(words))) AS start
    FROM split
), following AS (
    SELECT *, list(word) OVER (PARTITION BY row_no ORDER BY start ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
    FROM placed
), windows AS (
    SELECT id AS item_id, len(ahead) AS n, ahead AS phrase
    FROM following WHERE NOT is_document AND len(ahead) = least(n_words, 10)
), runs AS (
    SELECT row_no, n, start, ahead[:n] AS phrase FROM following, (SELECT DISTINCT n FROM windows) WHERE is_document
), hits AS (
    SELECT row_no, count(DISTINCT place) AS n_hit, list_sort(list_distinct(list(item_id::VARCHAR))) AS items
    FROM (SELECT row_no, item_id, unnest(range(start, start + n)) AS place FROM runs JOIN windows USING (n, phrase))
    GROUP BY row_no
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM split LEFT JOIN hits USING (row_no) WHERE is_document
