SELECT order_id, customer_id FROM legacy_orders ANTI JOIN legacy_customers USING (customer_id)
