WITH split AS (
    SELECT *, regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1) AS tokens
    FROM order_export
), unquoted AS (
    SELECT *, [if(t[1] = '"', replace(t[2:-2], '""', '"'), nullif(t, '')) FOR t IN tokens] AS field
    FROM split
), judged AS (
    -- The tokens make up the whole line only if nothing between them had to be skipped.
    SELECT *, (len(tokens) = 5 AND array_to_string(tokens, ',') = line_text
               AND field[1] SIMILAR TO '-?\d+' AND try_cast(field[1] AS BIGINT) IS NOT NULL
               AND (field[2] IS NULL
                    OR field[2] SIMILAR TO '-?\d+' AND try_cast(field[2] AS BIGINT) IS NOT NULL)
              ) AS sound
    FROM unquoted
)
SELECT line_id, file_name,
       CASE WHEN line_text = 'order_id,customer_id,order_date,order_amount,order_status'
                THEN 'header'
            WHEN sound THEN 'parsed' ELSE 'malformed' END AS outcome,
       if(sound, field[1], NULL)::BIGINT AS order_id,
       if(sound, field[2], NULL)::BIGINT AS customer_id,
       if(sound, field[3], NULL) AS order_date,
       if(sound, field[4], NULL) AS order_amount,
       if(sound, field[5], NULL) AS order_status
FROM judged
