SELECT order_id, customer_id, order_date, order_amount,
       row_number() OVER history AS order_number,
       coalesce(sum(order_amount) OVER history, 0) AS running_amount,
       (order_date - lag(order_date) OVER history)::INTEGER AS days_since_previous
FROM reporting_orders
WINDOW history AS (PARTITION BY customer_id ORDER BY order_date NULLS LAST, order_id)
