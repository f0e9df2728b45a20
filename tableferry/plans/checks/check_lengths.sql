SELECT table_name, column_name, declared_width, list_max(lengths)::INTEGER AS max_length,
       coalesce(len([n FOR n IN lengths IF n > declared_width]), 0) AS violation_count
FROM (
    {{customer_lengths(legacy_customers)}} UNION ALL {{customer_lengths(customer_refresh)}}
    UNION ALL {{order_lengths(legacy_orders)}} UNION ALL {{order_lengths(order_refresh)}}
)
