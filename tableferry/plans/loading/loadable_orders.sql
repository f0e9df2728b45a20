-- The source orders that are their id's only row with one of the given customers.
FROM {{typed_orders(legacy_orders)}} SEMI JOIN $input USING (customer_id)
QUALIFY count(*) OVER (PARTITION BY order_id) = 1
