WITH source_ids AS (
    SELECT 'customers' AS entity, customer_id AS id FROM legacy_customers
    UNION ALL SELECT 'orders', order_id FROM legacy_orders
), target_ids AS (
    SELECT 'customers' AS entity, customer_id AS id, 0 AS added_in FROM reporting_customers
    UNION ALL SELECT 'customers', customer_id, 1 FROM {{migrate_customers}}
    UNION ALL SELECT 'orders', order_id, 0 FROM reporting_orders
    UNION ALL SELECT 'orders', order_id, 1 FROM {{resume_migration}}
), counts AS (
    SELECT run_no, name AS entity,
           (SELECT count(*) FROM source_ids WHERE entity = name) AS source_count,
           (SELECT count(*) FROM target_ids WHERE entity = name) AS target_count,
           (SELECT count(*) FROM target_ids WHERE entity = name AND added_in = run_no) AS inserted,
           (SELECT count(*) FROM source_ids NATURAL JOIN target_ids WHERE entity = name) AS present
    FROM (VALUES (1, 'customers'), (1, 'orders'), (2, 'customers'), (2, 'orders'))
        AS runs(run_no, name)
)
SELECT run_no, entity, source_count, target_count,
       inserted AS inserted_count, source_count - inserted AS not_inserted_count,
       present AS present_count, source_count - present AS absent_count
FROM counts
