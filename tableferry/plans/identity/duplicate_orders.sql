SELECT order_id, customer_id, order_date, order_amount,
       first(order_id) OVER purchase AS original_order_id,
       first(customer_id) OVER purchase AS original_customer_id
FROM reporting_orders JOIN {{people}} USING (customer_id)
WHERE order_date IS NOT NULL AND order_amount IS NOT NULL
WINDOW purchase AS (PARTITION BY person_id, order_date, order_amount ORDER BY order_id)
QUALIFY order_id <> original_order_id
