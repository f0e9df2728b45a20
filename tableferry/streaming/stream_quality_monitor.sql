SELECT date_trunc('hour', extracted_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour_start,
       count(*) AS row_count,
       count(*) - count(order_id) AS null_keys,
       count(*) - count(load_date) AS orphan_orders,
       count(order_date) - count(clean_order_date) AS lost_dates,
       count(order_amount) - count(clean_order_amount) AS lost_amounts,
       count(order_status) - count(clean_order_status) AS lost_statuses
FROM {{cleansed_orders(order_refresh)}} LEFT JOIN reporting_customers USING (customer_id)
GROUP BY hour_start
