SELECT *
FROM {{typed_orders(legacy_orders)}}
ANTI JOIN reporting_orders USING (order_id)
ANTI JOIN reporting_customers USING (customer_id)
JOIN (
    SELECT customer_id, min(refresh_date) AS released_on FROM customer_refresh GROUP BY ALL
) USING (customer_id)
QUALIFY count(*) OVER (PARTITION BY order_id) = 1
