SELECT * FROM {{typed_orders(legacy_orders)}} ANTI JOIN reporting_orders USING (order_id)
