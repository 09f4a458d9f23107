-- Accepted lines per state, topic and word, counted all at once.
WITH lines AS (
    SELECT state_id, list_transform(
        ['#doc', 'topic', 'typeindex'],
        lambda x: nullif(string_split(line_text, ' ')[list_position(string_split(header_line, ' '), x)], '')) AS ids
    FROM state_files JOIN state_lines USING (file_path) WHERE NOT starts_with(line_text, '#')
)
SELECT state_id, try_cast(ids[2] AS BIGINT) AS topic_id, try_cast(ids[3] AS BIGINT) AS token_id, count(*) AS n
FROM lines
WHERE len(list_filter(ids, lambda x: NOT regexp_full_match(x, '-?[0-9]{1,18}'))) = 0
  AND ids[2] IS NOT NULL AND ids[3] IS NOT NULL
GROUP BY ALL
