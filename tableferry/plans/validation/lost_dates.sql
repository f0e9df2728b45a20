SELECT 'customers' AS entity, customer_id AS row_key, created_date AS source_date,
       NULL::DATE AS target_date
FROM legacy_customers
SEMI JOIN (FROM reporting_customers WHERE created_date IS NULL) USING (customer_id)
WHERE created_date IS NOT NULL
UNION ALL
SELECT 'orders', order_id, order_date, NULL
FROM legacy_orders SEMI JOIN (FROM reporting_orders WHERE order_date IS NULL) USING (order_id)
WHERE order_date IS NOT NULL
