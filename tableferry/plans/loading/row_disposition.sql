WITH screened AS (
    SELECT 'customers' AS entity, customer_id AS row_key, customer_id,
           CASE WHEN customer_id IS NULL THEN 'null_key'
                WHEN load_date IS NOT NULL THEN 'already_loaded' END AS reason
    FROM legacy_customers LEFT JOIN reporting_customers USING (customer_id)
    UNION ALL
    SELECT 'orders', order_id, s.customer_id,
           CASE WHEN order_id IS NULL THEN 'null_key'
                WHEN t.load_date IS NOT NULL THEN 'already_loaded'
                WHEN c.load_date IS NULL THEN 'orphan' END
    FROM legacy_orders AS s
    LEFT JOIN reporting_customers AS c USING (customer_id)
    LEFT JOIN reporting_orders AS t USING (order_id)
)
SELECT entity, row_key, customer_id,
       coalesce(reason, if(count(*) OVER rivals > 1, 'duplicate_key', 'load')) AS disposition
FROM screened
WINDOW rivals AS (PARTITION BY entity, row_key, reason)
