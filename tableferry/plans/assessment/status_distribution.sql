SELECT order_status, count(*) AS status_count,
       sum(count(*)) OVER (PARTITION BY lower(rtrim(order_status, ' ')))::BIGINT AS folded_count
FROM legacy_orders
GROUP BY order_status
ORDER BY status_count DESC
