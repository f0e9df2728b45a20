SELECT * EXCLUDE (extracted_at)
FROM (
    FROM {{typed_orders(order_refresh)}}
    SEMI JOIN reporting_customers USING (customer_id)
    ANTI JOIN reporting_orders USING (order_id)
    QUALIFY count(*) OVER (PARTITION BY order_id, refresh_date) = 1
)
WHERE order_id IS NOT NULL
QUALIFY refresh_date = min(refresh_date) OVER (PARTITION BY order_id)
