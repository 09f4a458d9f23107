-- The overlap of each topic's top 20 words between states.
WITH top_words AS (
    SELECT state_id, topic_id, token_id FROM state_tokens WHERE topic_id IS NOT NULL AND token_id IS NOT NULL
    GROUP BY state_id, topic_id, token_id
    QUALIFY row_number() OVER (PARTITION BY state_id, topic_id ORDER BY count(*) DESC, token_id) <= 20
), top_sets AS (
    SELECT state_id, topic_id, list(token_id) AS words FROM top_words GROUP BY ALL
), compared AS (
    SELECT topic_id, len(list_intersect(a.words, b.words)) / len(list_distinct(a.words || b.words)) AS overlap
    FROM top_sets a JOIN top_sets b USING (topic_id) WHERE a.state_id < b.state_id
), cores AS (
    SELECT topic_id, n_states, count(*) FILTER (times = n_states) AS n_core
    FROM (SELECT topic_id, token_id, count(*) AS times FROM top_words GROUP BY ALL)
    JOIN (SELECT topic_id, count(*) AS n_states FROM top_sets GROUP BY ALL) USING (topic_id) GROUP BY ALL
)
SELECT topic_id, n_states, avg(overlap) AS mean_overlap, min(overlap) AS min_overlap, n_core
FROM cores LEFT JOIN compared USING (topic_id) GROUP BY ALL
