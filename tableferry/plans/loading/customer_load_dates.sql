-- Each customer id in the target after all refreshes, with the refresh that added it.
SELECT customer_id, DATE '-infinity' AS loaded_on FROM reporting_customers
UNION ALL
SELECT customer_id, refresh_date FROM {{stream_migrate_customers}}
