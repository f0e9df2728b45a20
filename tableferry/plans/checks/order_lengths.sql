-- The lengths of all values in each text column of an order table.
SELECT '$input' AS table_name,
       unnest(['order_date', 'order_amount', 'order_status']) AS column_name,
       20 AS declared_width,
       unnest([list(order_date), list(order_amount), list(order_status)]) AS lengths
FROM (SELECT length(rtrim(COLUMNS(*)::VARCHAR, ' ')) FROM $input)
