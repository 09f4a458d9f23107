-- The priors in the first alpha line and the first beta line of each state file.
WITH priors AS (
    SELECT state_id, split_part(line_text, ' ', 1) AS prior, list_transform(
        regexp_extract_all(line_text[instr(line_text, ':') + 1:], '[^ \t]+'),
        lambda x: if(regexp_full_match(x, '[+-]?\d+(\.\d+)?([eE][+-]?\d+)?'), try_cast(x AS DOUBLE), NULL)
    ) AS numbers
    FROM state_files JOIN state_lines USING (file_path)
    WHERE starts_with(line_text, '#alpha :') OR starts_with(line_text, '#beta :')
    QUALIFY row_number() OVER (PARTITION BY state_id, prior ORDER BY line_id) = 1
)
SELECT a.state_id, generate_subscripts(a.numbers, 1) - 1 AS topic_id, unnest(a.numbers) AS alpha, b.numbers[1] AS beta
FROM priors a LEFT JOIN priors b ON a.state_id = b.state_id AND b.prior = '#beta' WHERE a.prior = '#alpha'
