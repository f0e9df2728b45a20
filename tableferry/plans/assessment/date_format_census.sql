SELECT entity,
       CASE
           WHEN raw_date IS NULL THEN 'null'
           WHEN raw_date SIMILAR TO ' *' THEN 'blank'
           WHEN raw_date SIMILAR TO ' *\d{4}-\d\d?-\d\d? *' THEN 'yyyy-M-d'
           WHEN raw_date SIMILAR TO ' *\d\d?/\d\d?/\d{4} *' THEN 'M/d/yyyy'
           WHEN raw_date SIMILAR TO ' *\d{4}/\d\d?/\d\d? *' THEN 'yyyy/M/d'
           WHEN raw_date SIMILAR TO ' *\d\d?-[A-Za-z]{3}-\d{4} *' THEN 'd-MMM-yyyy'
           ELSE 'other'
       END AS date_shape,
       count(*) AS row_count,
       count(parsed) AS valid_count,
       count(*) FILTER (
           raw_date SIMILAR TO ' *\d\d?/.*' AND day(parsed) <= 12 AND day(parsed) <> month(parsed)
       ) AS ambiguous_count
FROM {{source_dates}}
GROUP BY ALL
