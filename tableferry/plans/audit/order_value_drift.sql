SELECT * FROM (
    SELECT order_id,
           unnest(['customer_id', 'order_date', 'order_amount', 'order_status']) AS column_name,
           unnest([s.customer_id::VARCHAR, clean_order_date::VARCHAR, clean_order_amount::VARCHAR,
                   clean_order_status]) AS expected_value,
           unnest([t.customer_id::VARCHAR, t.order_date::VARCHAR, t.order_amount::VARCHAR,
                   t.order_status]) AS target_value
    FROM (
        FROM {{cleansed_orders(legacy_orders)}} QUALIFY count(*) OVER (PARTITION BY order_id) = 1
    ) AS s
    JOIN reporting_orders AS t USING (order_id)
)
WHERE expected_value IS DISTINCT FROM target_value
