SELECT CASE grouping(state, city) WHEN 0 THEN 'city' WHEN 1 THEN 'state' ELSE 'total' END
           AS grouping_level,
       state, city, count(DISTINCT customer_id) AS customer_count,
       count(DISTINCT customer_id) FILTER (order_id IS NOT NULL) AS buyer_count,
       count(order_id) AS total_orders, coalesce(sum(order_amount), 0) AS total_order_amount
FROM reporting_customers LEFT JOIN reporting_orders USING (customer_id)
GROUP BY ROLLUP (state, city)
