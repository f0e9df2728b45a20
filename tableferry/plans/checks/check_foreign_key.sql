SELECT * EXCLUDE (load_date) FROM reporting_orders ANTI JOIN reporting_customers USING (customer_id)
