SELECT 'customers' AS entity, customer_id AS row_key, load_date
FROM reporting_customers ANTI JOIN legacy_customers USING (customer_id)
UNION ALL
SELECT 'orders', order_id, load_date FROM reporting_orders ANTI JOIN legacy_orders USING (order_id)
