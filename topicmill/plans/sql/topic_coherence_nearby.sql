-- Normalized mutual information of each topic's top ten words within five positions.
WITH top_words AS (
    SELECT topic_id, token_id, row_number() OVER (PARTITION BY topic_id ORDER BY count(*) DESC, token_id) AS rank
    FROM state_tokens WHERE topic_id IS NOT NULL AND token_id IS NOT NULL GROUP BY topic_id, token_id
    QUALIFY rank <= 10
), corpus AS (
    SELECT * FROM state_tokens WHERE document_id IS NOT NULL AND pos IS NOT NULL AND token_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY document_id, pos ORDER BY state_id, row_id) = 1
), near AS (
    SELECT a.token_id AS x, b.token_id AS y
    FROM (SELECT *, pos::HUGEINT + unnest([-5, -4, -3, -2, -1, 1, 2, 3, 4, 5]) AS other FROM corpus) a
    JOIN corpus b ON a.document_id = b.document_id AND b.pos = a.other
), pairs AS (
    SELECT topic_id, a.token_id AS x, b.token_id AS y, (SELECT count(*) FROM near) AS total
    FROM top_words a JOIN top_words b USING (topic_id) WHERE a.rank < b.rank
), scores AS (
    SELECT topic_id, coalesce(ln(n_xy * total / (n_x * n_y)) / ln(total / n_xy), -1) AS score
    FROM pairs
    LEFT JOIN (SELECT x, y, count(*) AS n_xy FROM near GROUP BY ALL) USING (x, y)
    LEFT JOIN (SELECT x, count(*) AS n_x FROM near GROUP BY ALL) USING (x)
    LEFT JOIN (SELECT x AS y, count(*) AS n_y FROM near GROUP BY ALL) USING (y)
)
SELECT topic_id, count(score) AS n_pairs, avg(score) AS coherence
FROM (SELECT DISTINCT topic_id FROM top_words) LEFT JOIN scores USING (topic_id) GROUP BY topic_id
