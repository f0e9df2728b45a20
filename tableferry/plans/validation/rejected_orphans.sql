SELECT order_id, customer_id FROM legacy_orders ANTI JOIN reporting_customers USING (customer_id)
