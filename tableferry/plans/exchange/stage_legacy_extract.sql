SELECT * FROM {{column_manifest(legacy_customers)}}
UNION ALL
SELECT * FROM {{column_manifest(legacy_orders)}}
