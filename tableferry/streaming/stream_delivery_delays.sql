SELECT entity, refresh_date,
       (refresh_date - (extracted_at AT TIME ZONE 'UTC')::DATE)::INTEGER AS days_in_transit,
       count(*) AS row_count
FROM (
    SELECT 'customers' AS entity, extracted_at, refresh_date FROM customer_refresh
    UNION ALL
    SELECT 'orders', extracted_at, refresh_date FROM order_refresh
)
GROUP BY ALL
