SELECT 'customers' AS entity, customer_id AS row_key, column_name, bad_value
FROM reporting_customers UNPIVOT (bad_value FOR column_name IN (email, phone, state))
WHERE NOT CASE column_name
    WHEN 'email' THEN bad_value LIKE '%_@__%.__%'
    WHEN 'phone' THEN bad_value SIMILAR TO '\(\d{3}\) \d{3}-\d{4}'
    ELSE bad_value SIMILAR TO '[A-Z]{2}'
END
UNION ALL
SELECT 'orders', order_id, 'order_status', order_status
FROM reporting_orders
WHERE order_status NOT IN ('Completed', 'Pending', 'Shipped', 'Cancelled')
