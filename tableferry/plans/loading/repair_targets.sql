WITH usable_customers AS (
    FROM {{typed_customers(legacy_customers)}}
    QUALIFY count(*) OVER (PARTITION BY customer_id) = 1 AND NOT is_too_long
), repaired_customers AS (
    SELECT customer_id FROM usable_customers
    UNION
    SELECT customer_id FROM reporting_customers SEMI JOIN legacy_customers USING (customer_id)
), usable_orders AS {{loadable_orders(repaired_customers)}},
compared AS (
    SELECT 'customers' AS entity, customer_id AS row_key, t.load_date, concat_ws(',',
               if(u.first_name IS DISTINCT FROM t.first_name, 'first_name', NULL),
               if(u.last_name IS DISTINCT FROM t.last_name, 'last_name', NULL),
               if(u.email IS DISTINCT FROM t.email, 'email', NULL),
               if(u.phone IS DISTINCT FROM t.phone, 'phone', NULL),
               if(u.city IS DISTINCT FROM t.city, 'city', NULL),
               if(u.state IS DISTINCT FROM t.state, 'state', NULL),
               if(u.created_date IS DISTINCT FROM t.created_date, 'created_date', NULL)) AS changed
    FROM usable_customers AS u LEFT JOIN reporting_customers AS t USING (customer_id)
    UNION ALL
    SELECT 'orders', order_id, t.load_date, concat_ws(',',
               if(u.customer_id IS DISTINCT FROM t.customer_id, 'customer_id', NULL),
               if(u.order_date IS DISTINCT FROM t.order_date, 'order_date', NULL),
               if(u.order_amount IS DISTINCT FROM t.order_amount, 'order_amount', NULL),
               if(u.order_status IS DISTINCT FROM t.order_status, 'order_status', NULL))
    FROM usable_orders AS u LEFT JOIN reporting_orders AS t USING (order_id)
)
SELECT entity, row_key, 'inserted' AS action, NULL::VARCHAR AS changed_columns
FROM compared WHERE load_date IS NULL
UNION ALL
SELECT entity, row_key, 'corrected', changed
FROM compared WHERE load_date IS NOT NULL AND changed != ''
UNION ALL
SELECT 'customers', customer_id, 'retired', NULL
FROM reporting_customers ANTI JOIN legacy_customers USING (customer_id)
UNION ALL
SELECT 'orders', order_id, 'retired', NULL
FROM reporting_orders ANTI JOIN usable_orders USING (order_id)
WHERE order_id NOT IN (SELECT order_id FROM legacy_orders)
   OR customer_id NOT IN (SELECT customer_id FROM repaired_customers)
