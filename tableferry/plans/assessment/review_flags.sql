SELECT 'customers' AS entity, customer_id AS row_key, 'missing_last_name' AS rule_name
FROM legacy_customers WHERE coalesce(trim(last_name, ' '), '') = ''
UNION ALL
SELECT 'customers', customer_id, 'state_not_two_characters'
FROM legacy_customers WHERE length(trim(state, ' ')) NOT IN (0, 2)
UNION ALL
SELECT 'orders', order_id, 'status_not_approved'
FROM {{cleansed_orders(legacy_orders)}}
WHERE order_status IS NOT NULL AND clean_order_status IS NULL
