WITH blanks AS (
    SELECT 'customers' AS entity,
           count(if(trim(COLUMNS(* EXCLUDE (customer_id, created_date)), ' ') = '', 1, NULL))
    FROM legacy_customers
    UNION ALL BY NAME
    SELECT 'orders' AS entity, count(*) FILTER (trim(order_status, ' ') = '') AS order_status
    FROM legacy_orders
)
SELECT entity, column_name, blank_count
FROM blanks UNPIVOT (blank_count FOR column_name IN (COLUMNS(* EXCLUDE (entity))))
