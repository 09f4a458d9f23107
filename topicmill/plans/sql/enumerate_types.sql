-- Every row with its word's number by first appearance.
WITH types AS (
    SELECT state_id, row_number() OVER (PARTITION BY state_id ORDER BY min(row_id)) - 1 AS type_id, token
    FROM state_tokens WHERE token IS NOT NULL GROUP BY state_id, token
)
SELECT row_id, state_id, token, type_id FROM state_tokens LEFT JOIN types USING (state_id, token)
