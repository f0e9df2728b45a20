WITH stored (entity, target_count) AS (
    SELECT 'customers', count(*) FROM reporting_customers
    UNION ALL
    SELECT 'orders', count(*) FROM reporting_orders
)
SELECT entity, count(disposition) AS source_count, target_count,
       count(*) FILTER (disposition = 'already_loaded') AS already_loaded,
       count(*) FILTER (disposition = 'orphan') AS orphan,
       count(*) FILTER (disposition = 'duplicate_key') AS duplicate_key,
       count(*) FILTER (disposition = 'load') AS pending
FROM stored LEFT JOIN {{row_disposition}} USING (entity)
GROUP BY entity, target_count
