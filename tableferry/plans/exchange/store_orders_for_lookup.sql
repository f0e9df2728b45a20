SELECT order_status, count(*) AS order_count, count(DISTINCT customer_id) AS customer_count,
       coalesce(sum(order_amount), 0) AS total_amount
FROM reporting_orders
GROUP BY order_status
