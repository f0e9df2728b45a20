SELECT
    (SELECT count(*) FROM legacy_customers) AS total_customers,
    (SELECT count(*) FROM legacy_orders) AS total_orders,
    (SELECT count(*) FROM {{duplicate_groups}}) AS duplicate_customer_groups,
    (SELECT count(*) FROM {{invalid_emails}}) AS invalid_emails,
    (SELECT count(*) FROM {{invalid_amounts}}) AS invalid_order_amounts,
    count(*) FILTER (entity = 'orders') AS invalid_order_dates,
    count(*) FILTER (entity = 'customers') AS invalid_created_dates,
    (SELECT count(*) FROM {{source_orphans}}) AS orphan_orders
FROM {{invalid_dates}}
