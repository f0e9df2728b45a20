SELECT order_id, order_amount, clean_order_amount AS loaded_amount
FROM {{cleansed_orders(legacy_orders)}}
WHERE order_amount IS NOT NULL AND {{parsed_number(order_amount)}} IS NULL
