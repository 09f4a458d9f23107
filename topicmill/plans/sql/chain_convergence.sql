-- The potential scale reduction of each topic's share.
WITH shares AS (
    SELECT state_id, topic_id, count(*) / sum(count(*)) OVER (PARTITION BY state_id) AS share
    FROM state_tokens WHERE topic_id IS NOT NULL GROUP BY state_id, topic_id
), qualifying AS (
    SELECT state_id, chain_name, count(*) OVER (PARTITION BY chain_name) AS length,
           row_number() OVER (PARTITION BY chain_name ORDER BY iteration DESC, state_id DESC) AS age
    FROM sampler_states WHERE NOT burn_in AND state_id IN (SELECT state_id FROM shares) QUALIFY length >= 2
), taken AS (
    SELECT * FROM qualifying
    WHERE age <= (SELECT min(length) FROM qualifying) AND (SELECT count(DISTINCT chain_name) FROM qualifying) >= 2
), grid AS (
    SELECT * FROM taken, (SELECT DISTINCT topic_id FROM shares JOIN taken USING (state_id))
), chains AS (
    SELECT topic_id, chain_name, count(*) AS n, avg(coalesce(share, 0)) AS mean,
           var_samp(coalesce(share, 0)) AS variance, count(DISTINCT coalesce(share, 0)) > 1 AS varies
    FROM grid LEFT JOIN shares USING (state_id, topic_id) GROUP BY ALL
)
SELECT topic_id, avg(mean) AS mean_share,
       CASE WHEN bool_or(varies) THEN sqrt((n - 1) / n + var_samp(mean) / avg(variance)) END AS r_hat
FROM chains GROUP BY topic_id, n
