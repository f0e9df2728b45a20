WITH sound_customers AS (
    FROM {{typed_customers(customer_refresh)}} WHERE NOT is_too_long
), sound_orders AS (
    FROM {{typed_orders(order_refresh)}} SEMI JOIN reporting_customers USING (customer_id)
), versions AS (
    SELECT 'customers' AS entity, customer_id AS row_key, extracted_at,
           row_number() OVER (
               ORDER BY extracted_at NULLS FIRST, first_name, last_name, email NULLS FIRST,
                        phone NULLS FIRST, city NULLS FIRST, state NULLS FIRST,
                        created_date NULLS FIRST
           ) AS position,
           ['first_name', 'last_name', 'email', 'phone', 'city', 'state', 'created_date'] AS names,
           [first_name, last_name, email, phone, city, state, created_date::VARCHAR] AS texts
    FROM (FROM reporting_customers UNION ALL BY NAME FROM sound_customers)
    UNION ALL
    SELECT 'orders', order_id, extracted_at,
           row_number() OVER (
               ORDER BY extracted_at NULLS FIRST, customer_id NULLS FIRST, order_date NULLS FIRST,
                        order_amount NULLS FIRST, order_status NULLS FIRST
           ),
           ['customer_id', 'order_date', 'order_amount', 'order_status'],
           [customer_id::VARCHAR, order_date::VARCHAR, order_amount::VARCHAR, order_status]
    FROM (FROM reporting_orders UNION ALL BY NAME FROM sound_orders)
)
SELECT entity, row_key, extracted_at, column_name,
       lag(new_value) OVER history AS old_value, new_value
FROM (SELECT *, unnest(names) AS column_name, unnest(texts) AS new_value FROM versions)
WHERE row_key IS NOT NULL
WINDOW history AS (PARTITION BY entity, row_key, column_name ORDER BY position)
QUALIFY row_number() OVER history > 1 AND old_value IS DISTINCT FROM new_value
