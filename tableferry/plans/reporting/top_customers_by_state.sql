SELECT state,
       row_number() OVER (PARTITION BY state ORDER BY total_order_amount DESC, customer_id)::INTEGER
           AS state_rank,
       customer_id, customer_name, total_orders, total_order_amount
FROM {{customer_summary}}
WHERE total_orders > 0
QUALIFY state_rank <= 10
