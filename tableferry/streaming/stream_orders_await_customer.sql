SELECT *, CASE WHEN customer_seen_at <= order_seen_at THEN 'ready'
               WHEN customer_seen_at <= order_seen_at + INTERVAL 48 HOURS THEN 'waited'
               ELSE 'orphan' END AS outcome
FROM (
    SELECT order_id, customer_id, min(extracted_at) AS order_seen_at
    FROM order_refresh ANTI JOIN reporting_customers USING (customer_id)
    WHERE order_id IS NOT NULL AND customer_id IS NOT NULL
    GROUP BY ALL
)
LEFT JOIN (
    SELECT customer_id, min(extracted_at) AS customer_seen_at FROM customer_refresh GROUP BY ALL
) USING (customer_id)
