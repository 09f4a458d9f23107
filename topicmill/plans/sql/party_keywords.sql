-- Each party's ten keywords within each topic.
WITH cells AS (
    SELECT topic_id, party, token_id, count(*) AS n, sum(count(*)) OVER (PARTITION BY topic_id, token_id) - n AS m,
           sum(count(*)) OVER (PARTITION BY topic_id, party) AS a, sum(count(*)) OVER (PARTITION BY topic_id) - a AS b
    FROM state_tokens JOIN document_index USING (document_id)
    WHERE topic_id IS NOT NULL AND token_id IS NOT NULL AND party IS NOT NULL GROUP BY topic_id, party, token_id
), scored AS (
    SELECT *, (n + m) / (a + b) AS r, 2 * (n * ln(n / (a * r)) + if(m > 0, m * ln(m / (b * r)), 0)) AS keyness
    FROM cells WHERE b > 0 AND n * b > m * a
)
SELECT topic_id, party,
       (row_number() OVER (PARTITION BY topic_id, party ORDER BY round(keyness, 6) DESC, token_id))::INTEGER AS rank,
       token_id, n, keyness
FROM scored QUALIFY rank <= 10
