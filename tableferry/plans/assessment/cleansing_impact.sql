WITH columns AS (
    SELECT 'customers' AS entity, unnest(
        ['first_name', 'last_name', 'email', 'phone', 'city', 'state', 'created_date']
    ) AS column_name, unnest(range(7)) AS position
    UNION ALL
    SELECT 'orders', unnest(['order_date', 'order_amount', 'order_status']), unnest(range(3))
), cells AS (
    SELECT 'customers' AS entity, unnest(range(7)) AS position,
           unnest([first_name, last_name, email, phone, city, state, created_date]) AS raw,
           unnest([clean_first_name, clean_last_name, clean_email, clean_phone, clean_city,
                   clean_state, clean_created_date::VARCHAR]) AS clean
    FROM {{cleansed_customers(legacy_customers)}}
    UNION ALL
    SELECT 'orders', unnest(range(3)), unnest([order_date, order_amount, order_status]),
           unnest([clean_order_date::VARCHAR, clean_order_amount::VARCHAR, clean_order_status])
    FROM {{cleansed_orders(legacy_orders)}}
), effects AS (
    SELECT entity, column_name,
           CASE
               WHEN cells.position IS NULL THEN NULL
               WHEN column_name LIKE '%name' AND coalesce(trim(raw, ' '), '') = '' THEN 'defaulted'
               WHEN raw IS NULL THEN 'null'
               WHEN clean IS NULL THEN 'lost'
               WHEN clean = raw THEN 'unchanged'
               ELSE 'changed'
           END AS effect
    FROM columns LEFT JOIN cells USING (entity, position)
)
SELECT entity, column_name,
       count(*) FILTER (effect = 'defaulted') AS defaulted_count,
       count(*) FILTER (effect = 'null') AS null_count,
       count(*) FILTER (effect = 'lost') AS lost_count,
       count(*) FILTER (effect = 'unchanged') AS unchanged_count,
       count(*) FILTER (effect = 'changed') AS changed_count
FROM effects
GROUP BY ALL
