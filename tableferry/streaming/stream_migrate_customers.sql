SELECT * EXCLUDE (extracted_at, is_too_long)
FROM (
    FROM {{typed_customers(customer_refresh)}} ANTI JOIN reporting_customers USING (customer_id)
    QUALIFY count(*) OVER (PARTITION BY customer_id, refresh_date) = 1
)
WHERE customer_id IS NOT NULL AND NOT is_too_long
QUALIFY refresh_date = min(refresh_date) OVER (PARTITION BY customer_id)
