SELECT * EXCLUDE (is_too_long), first_name || ' ' || last_name AS customer_name
FROM {{typed_customers(legacy_customers)}} ANTI JOIN reporting_customers USING (customer_id)
