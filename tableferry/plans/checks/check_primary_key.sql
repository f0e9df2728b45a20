SELECT 'customers' AS entity, customer_id AS row_key, count(*) AS row_count,
       count(DISTINCT customer) AS version_count
FROM legacy_customers AS customer GROUP BY customer_id HAVING count(*) > 1
UNION ALL
SELECT 'orders', order_id, count(*), count(DISTINCT purchase)
FROM legacy_orders AS purchase GROUP BY order_id HAVING count(*) > 1
