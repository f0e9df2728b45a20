WITH enlarged AS (FROM reporting_customers UNION ALL FROM {{migrate_customers}})
SELECT * FROM {{loadable_orders(enlarged)}} ANTI JOIN reporting_orders USING (order_id)
