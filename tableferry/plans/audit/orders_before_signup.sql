SELECT order_id, customer_id, order_date, created_date,
       (created_date - order_date)::INTEGER AS days_early
FROM reporting_orders JOIN reporting_customers USING (customer_id)
WHERE order_date < created_date
