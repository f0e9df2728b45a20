SELECT customer_id, phone AS source_phone, NULL::VARCHAR AS target_phone
FROM legacy_customers SEMI JOIN (FROM reporting_customers WHERE phone IS NULL) USING (customer_id)
WHERE phone IS NOT NULL
