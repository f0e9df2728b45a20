WITH nulls AS (
    SELECT 'customers' AS entity, count(*) AS row_count,
           count(*) - count(COLUMNS(* EXCLUDE (customer_id)))
    FROM legacy_customers
    UNION ALL BY NAME
    SELECT 'orders' AS entity, count(*) AS row_count,
           count(*) - count(COLUMNS(* EXCLUDE (order_id)))
    FROM legacy_orders
)
SELECT entity, column_name, row_count, null_count
FROM nulls UNPIVOT (null_count FOR column_name IN (COLUMNS(* EXCLUDE (entity, row_count))))
