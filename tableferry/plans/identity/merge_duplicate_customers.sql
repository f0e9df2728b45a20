SELECT person_id, count(DISTINCT customer_id) AS member_count,
       min(created_date) AS first_created_date,
       arg_max(phone, customer_id) FILTER (phone IS NOT NULL) AS phone,
       count(order_id) AS total_orders, coalesce(sum(order_amount), 0) AS total_order_amount
FROM {{people}} LEFT JOIN reporting_orders USING (customer_id)
GROUP BY person_id
