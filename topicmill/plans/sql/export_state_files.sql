-- The lines of each listed state's text file.
SELECT state_id, 1::BIGINT AS line_no, '#doc source pos typeindex type topic' AS line_text FROM sampler_states
UNION ALL
SELECT state_id, 1 + row_number() OVER (PARTITION BY state_id ORDER BY row_id), concat(
    document_id, ' ', regexp_replace(coalesce(nullif(source_name, ''), 'NA'), '[ \t\r\n]', '_', 'g'), ' ', pos, ' ',
    token_id, ' ', regexp_replace(token, '[ \t\r\n]', '_', 'g'), ' ', topic_id)
FROM state_tokens SEMI JOIN sampler_states USING (state_id)
