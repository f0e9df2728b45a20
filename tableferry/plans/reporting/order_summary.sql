SELECT order_id, customer_id, first_name || ' ' || last_name AS customer_name,
       order_date, order_amount, order_status
FROM reporting_orders JOIN reporting_customers USING (customer_id)
