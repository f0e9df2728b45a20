WITH accepted AS {{loadable_customers(legacy_customers)}},
purchases AS {{loadable_orders(accepted)}},
counts AS (
    SELECT (SELECT count(*) FROM legacy_customers) AS source_customers,
           (SELECT count(*) FROM accepted) AS target_customers,
           (SELECT count(*) FROM legacy_orders) AS source_orders,
           (SELECT count(*) FROM purchases) AS target_orders,
           NOT EXISTS (
               SELECT customer_id FROM legacy_customers ANTI JOIN accepted USING (customer_id)
               GROUP BY customer_id HAVING count(*) = 1
           ) AS passed
)
SELECT source_customers, target_customers,
       source_customers - target_customers AS rejected_customers,
       source_orders, target_orders, source_orders - target_orders AS rejected_orders,
       (SELECT count(*) FROM legacy_orders ANTI JOIN accepted USING (customer_id)) AS orphan_orders,
       if(passed, 'PASS', 'FAIL') AS validation_status,
       if(passed, (SELECT coalesce(sum(order_amount), 0) FROM purchases), NULL) AS published_amount
FROM counts
