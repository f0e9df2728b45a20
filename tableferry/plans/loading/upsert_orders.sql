WITH winners AS (
    SELECT DISTINCT ON (order_id) order_id, customer_id, order_date, order_amount, order_status
    FROM {{typed_orders(order_refresh)}} SEMI JOIN reporting_customers USING (customer_id)
    WHERE order_id IS NOT NULL
    ORDER BY extracted_at DESC, customer_id DESC, order_date DESC NULLS LAST,
             order_amount DESC NULLS LAST, order_status DESC NULLS LAST
), changes AS (
    FROM winners EXCEPT SELECT * EXCLUDE (load_date) FROM reporting_orders
)
SELECT *, 'kept' AS merge_action FROM reporting_orders ANTI JOIN changes USING (order_id)
UNION ALL
SELECT *, TIMESTAMPTZ '2025-07-10 02:00:00+00',
       if(order_id IN (SELECT order_id FROM reporting_orders), 'updated', 'inserted')
FROM changes
