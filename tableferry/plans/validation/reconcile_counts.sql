SELECT entity, source_count, target_count, source_count - target_count AS difference,
       migrated_count, source_count - migrated_count AS rejected_count
FROM (
    SELECT 'customers' AS entity, count(*) AS source_count, count(load_date) AS migrated_count,
           (SELECT count(*) FROM reporting_customers) AS target_count
    FROM legacy_customers LEFT JOIN reporting_customers USING (customer_id)
    UNION ALL
    SELECT 'orders', count(*), count(load_date), (SELECT count(*) FROM reporting_orders)
    FROM legacy_orders LEFT JOIN reporting_orders USING (order_id)
)
