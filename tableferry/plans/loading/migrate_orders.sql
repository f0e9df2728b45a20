SELECT *, TIMESTAMPTZ '2025-07-01 02:00:00+00' AS load_date
FROM {{loadable_orders(reporting_customers)}} ANTI JOIN reporting_orders USING (order_id)
