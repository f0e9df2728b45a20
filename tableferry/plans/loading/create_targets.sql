WITH reporting_customers AS (SELECT customer_id, now() AS load_date FROM legacy_customers LIMIT 0),
     reporting_orders AS (SELECT order_id, now() AS load_date FROM legacy_orders LIMIT 0)
FROM {{pending_rows}}
