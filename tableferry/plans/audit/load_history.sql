WITH stored AS (
    SELECT 'customers' AS entity, customer_id AS row_key, load_date FROM reporting_customers
    UNION ALL
    SELECT 'orders', order_id, load_date FROM reporting_orders
), loads AS (
    SELECT entity, load_date, count(*) AS row_count,
           lag(load_date) OVER (PARTITION BY entity ORDER BY load_date) AS previous
    FROM stored GROUP BY entity, load_date
), expected AS (
    SELECT 'customers' AS entity, customer_id AS row_key, created_date AS day
    FROM {{typed_customers(legacy_customers)}} QUALIFY count(*) OVER (PARTITION BY customer_id) = 1
    UNION ALL
    SELECT 'orders', order_id, order_date FROM {{loadable_orders(reporting_customers)}}
), traced AS (
    SELECT entity, day, load_date IS NULL AS absent
    FROM expected LEFT JOIN stored USING (entity, row_key)
)
SELECT l.entity, load_date, row_count, count(day) AS due_count,
       count(day) FILTER (absent) AS left_behind, 5 * left_behind > due_count AS stopped_midway
FROM loads AS l
LEFT JOIN traced AS t
    ON t.entity = l.entity AND day < load_date::DATE AND (previous IS NULL OR day >= previous::DATE)
GROUP BY l.entity, load_date, row_count
