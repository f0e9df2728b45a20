WITH visible AS (
    FROM (
        SELECT *, true AS was_there FROM reporting_orders
        UNION ALL SELECT *, false FROM {{migrate_orders}}
    ) SEMI JOIN reporting_customers USING (customer_id)
), stages AS (
    SELECT 'before' AS stage, count(*) AS order_count,
           coalesce(sum(order_amount), 0) AS total_amount
    FROM visible WHERE was_there
    UNION ALL
    SELECT 'after', count(*), coalesce(sum(order_amount), 0) FROM visible
)
SELECT 'order_summary' AS view_name, stage, order_count AS row_count, order_count, total_amount
FROM stages
UNION ALL
SELECT 'customer_summary', stage, (SELECT count(*) FROM reporting_customers),
       order_count, total_amount
FROM stages
