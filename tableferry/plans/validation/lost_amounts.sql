SELECT order_id, order_amount AS source_order_amount, NULL::DECIMAL(10, 2) AS target_order_amount
FROM legacy_orders SEMI JOIN (FROM reporting_orders WHERE order_amount IS NULL) USING (order_id)
WHERE order_amount IS NOT NULL
