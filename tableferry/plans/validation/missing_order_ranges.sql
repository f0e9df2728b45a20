WITH expected AS (
    SELECT order_id, row_number() OVER (ORDER BY order_id) AS position
    FROM legacy_orders SEMI JOIN reporting_customers USING (customer_id)
    GROUP BY order_id
), absent AS (
    SELECT order_id, position - row_number() OVER (ORDER BY order_id) AS run
    FROM expected ANTI JOIN reporting_orders USING (order_id)
)
SELECT min(order_id) AS first_order_id, max(order_id) AS last_order_id, count(*) AS order_count
FROM absent
GROUP BY run
