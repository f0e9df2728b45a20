WITH cells AS (
    SELECT 'customer_refresh' AS table_name, refresh_date,
           unnest(['customer_id', 'first_name', 'last_name']) AS column_name,
           unnest([customer_id::VARCHAR, first_name, last_name]) AS value
    FROM customer_refresh
    UNION ALL
    SELECT 'order_refresh', refresh_date, unnest(['order_id', 'customer_id']),
           unnest([order_id::VARCHAR, customer_id::VARCHAR])
    FROM order_refresh
)
SELECT table_name, refresh_date, column_name, count(*) AS row_count,
       count(*) - count(value) AS violation_count
FROM cells
GROUP BY ALL
