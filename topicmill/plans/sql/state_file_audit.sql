-- The lines of each state file by how each dialect reads them.
WITH dialects AS (
    SELECT unnest(['plain', 'quoted', 'whitespace']) AS dialect
), texts AS (
    SELECT header_line AS text FROM state_files UNION SELECT line_text FROM state_lines
), split AS (
    SELECT text, dialect, list_transform(
        CASE dialect WHEN 'plain' THEN string_split(text, ' ')
                     WHEN 'quoted' THEN regexp_extract_all(text || ' ', '("(?:[^"]|"")*"|[^ ]*) ', 1)
                     ELSE regexp_extract_all(text || ' ', '("(?:[^"]|"")*"|[^ \t]+)[ \t]+', 1) END,
        lambda x: nullif(if(dialect <> 'plain' AND regexp_full_match(x, '"([^"]|"")*"'), x[2:-2], x), '')) AS fields
    FROM texts, dialects
), ids AS (
    SELECT state_id, line.dialect, line_text,
           list_transform(['#doc', 'typeindex', 'topic'], lambda x: line.fields[list_position(head.fields, x)]) AS ids
    FROM state_files JOIN state_lines USING (file_path)
    JOIN split line ON line.text = line_text
    JOIN split head ON head.text = header_line AND head.dialect = line.dialect
), classes AS (
    SELECT state_id, dialect, CASE
        WHEN regexp_full_match(line_text, '[ \t]*') THEN 'blank'
        WHEN starts_with(line_text, '#') THEN 'comment'
        WHEN len(list_filter(ids, lambda x: NOT regexp_full_match(x, '-?[0-9]{1,18}'))) > 0 THEN 'rejected'
        WHEN list_count(ids) < 3 THEN 'partial' ELSE 'complete' END AS class
    FROM ids
)
SELECT state_id, dialect, count(*) FILTER (class = 'blank') AS n_blank,
       count(*) FILTER (class = 'comment') AS n_comment, count(*) FILTER (class = 'rejected') AS n_rejected,
       count(*) FILTER (class = 'partial') AS n_partial, count(*) FILTER (class = 'complete') AS n_complete
FROM (SELECT state_id, dialect FROM state_files, dialects) LEFT JOIN classes USING (state_id, dialect) GROUP BY ALL
