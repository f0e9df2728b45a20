SELECT customer_id, first_name, last_name
FROM legacy_customers ANTI JOIN reporting_customers USING (customer_id)
