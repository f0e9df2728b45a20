SELECT customer_id, email AS source_email, NULL::VARCHAR AS target_email
FROM legacy_customers SEMI JOIN (FROM reporting_customers WHERE email IS NULL) USING (customer_id)
WHERE email IS NOT NULL
