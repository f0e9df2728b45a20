WITH streamed AS (
    SELECT DISTINCT ON (order_id) order_id, customer_id, order_amount
    FROM {{typed_orders(order_refresh)}} SEMI JOIN reporting_customers USING (customer_id)
    WHERE order_id IS NOT NULL
    ORDER BY extracted_at DESC, customer_id DESC, order_amount DESC NULLS LAST
), latest AS (
    FROM streamed
    UNION ALL
    SELECT order_id, customer_id, order_amount
    FROM reporting_orders ANTI JOIN streamed USING (order_id)
)
SELECT customer_id, count(order_id) AS total_orders,
       coalesce(sum(order_amount), 0) AS total_order_amount
FROM reporting_customers LEFT JOIN latest USING (customer_id)
GROUP BY customer_id
