WITH accepted AS {{loadable_customers(legacy_customers)}},
purchases AS {{loadable_orders(accepted)}}
SELECT 1 AS step_no, * FROM {{create_targets}}
UNION ALL (
    WITH reporting_customers AS (SELECT customer_id, now() AS load_date FROM accepted),
         reporting_orders AS (SELECT order_id, now() AS load_date FROM purchases LIMIT 0)
    SELECT 2, * FROM {{pending_rows}}
)
UNION ALL (
    WITH reporting_customers AS (SELECT customer_id, now() AS load_date FROM accepted),
         reporting_orders AS (SELECT order_id, now() AS load_date FROM purchases)
    SELECT 3, * FROM {{pending_rows}}
)
