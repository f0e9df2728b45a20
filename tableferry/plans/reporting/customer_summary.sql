SELECT customer_id, first_name || ' ' || last_name AS customer_name, email, phone, city, state,
       coalesce(orders, 0) AS total_orders,
       coalesce(spend, 0)::DECIMAL(38, 2) AS total_order_amount,
       coalesce(average, 0)::DECIMAL(38, 6) AS average_order_amount
FROM reporting_customers LEFT JOIN {{customer_spend(reporting_orders)}} USING (customer_id)
