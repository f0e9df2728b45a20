SELECT ['month_status', 'month', 'status', 'total'][grouping(order_month, order_status) + 1]
           AS grouping_level,
       order_month, order_status, count(*) AS order_count,
       count(DISTINCT customer_id) AS customer_count,
       coalesce(sum(order_amount), 0) AS total_amount
FROM (SELECT *, date_trunc('month', order_date)::DATE AS order_month FROM reporting_orders)
GROUP BY CUBE (order_month, order_status)
