-- Every source date, raw and parsed.
SELECT 'customers' AS entity, customer_id AS row_key, created_date AS raw_date,
       {{parsed_date(created_date)}} AS parsed
FROM legacy_customers
UNION ALL
SELECT 'orders', order_id, order_date, {{parsed_date(order_date)}} FROM legacy_orders
