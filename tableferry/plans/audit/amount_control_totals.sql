SELECT date_trunc('month', day)::DATE AS order_month,
       count(*) FILTER (side = 'source') AS source_orders,
       count(*) FILTER (side = 'target') AS target_orders,
       coalesce(sum(amount) FILTER (side = 'source'), 0) AS source_amount,
       coalesce(sum(amount) FILTER (side = 'target'), 0) AS target_amount,
       source_amount - target_amount AS amount_difference
FROM (
    SELECT 'source' AS side, clean_order_date AS day, clean_order_amount AS amount
    FROM {{cleansed_orders(legacy_orders)}}
    UNION ALL
    SELECT 'target', order_date, order_amount FROM reporting_orders
)
GROUP BY order_month
