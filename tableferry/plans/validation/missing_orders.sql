SELECT order_id, customer_id
FROM legacy_orders
SEMI JOIN reporting_customers USING (customer_id)
ANTI JOIN reporting_orders USING (order_id)
