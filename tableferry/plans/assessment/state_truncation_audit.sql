SELECT state_text, rpad(state_text, 2, ' ') AS state_code, count(*) AS row_count,
       length(state_text) > 2 AS truncated,
       count(*) OVER (PARTITION BY rpad(state_text, 2, ' ')) AS texts_sharing_code
FROM (SELECT upper(trim(state, ' ')) AS state_text FROM legacy_customers)
WHERE state_text <> ''
GROUP BY state_text
