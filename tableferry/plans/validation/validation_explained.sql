WITH absent AS (
    SELECT 'customers' AS entity, count(*) OVER (PARTITION BY customer_id) AS copies
    FROM {{missing_customers}}
    UNION ALL
    SELECT 'orders', count(*) OVER (PARTITION BY order_id) FROM {{missing_orders}}
)
SELECT count(*) FILTER (entity = 'customers' AND copies = 1) AS missing_customers,
       count(*) FILTER (entity = 'orders' AND copies = 1) AS missing_orders,
       (SELECT count(*) FROM {{rejected_orphans}}) AS orphan_orders,
       count(*) FILTER (entity = 'customers' AND copies > 1) AS duplicate_key_customers,
       count(*) FILTER (entity = 'orders' AND copies > 1) AS duplicate_key_orders,
       if(count(*) FILTER (copies = 1) = 0, 'PASS', 'FAIL') AS validation_status
FROM absent
