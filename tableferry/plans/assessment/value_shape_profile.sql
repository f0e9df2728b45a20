WITH cells AS (
    SELECT column_name, value
    FROM legacy_customers UNPIVOT (value FOR column_name IN (phone, created_date))
    UNION ALL
    SELECT column_name, value
    FROM legacy_orders UNPIVOT (value FOR column_name IN (order_date, order_amount))
)
SELECT column_name,
       regexp_replace(regexp_replace(value, '[0-9]', '9', 'g'), '[A-Za-z]+', 'A', 'g')
           AS value_shape,
       count(*) AS row_count, count(DISTINCT value) AS distinct_count, min(value) AS example
FROM cells
GROUP BY ALL
