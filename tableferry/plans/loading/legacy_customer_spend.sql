WITH accepted AS (
    FROM {{typed_customers(legacy_customers)}} QUALIFY count(*) OVER (PARTITION BY customer_id) = 1
), purchases AS {{loadable_orders(accepted)}}
SELECT customer_id, first_name || ' ' || last_name AS customer_name,
       coalesce(orders, 0) AS total_orders,
       coalesce(spend, 0)::DECIMAL(38, 2) AS total_order_amount,
       coalesce(average, 0)::DECIMAL(38, 6) AS average_order_amount
FROM accepted LEFT JOIN {{customer_spend(purchases)}} USING (customer_id)
