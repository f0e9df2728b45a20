WITH summary AS (
    SELECT *, trim(customer_name, ' ') AS name, regexp_replace(phone, '[(). -]', '', 'g') AS digits
    FROM {{customer_summary}}
), latest AS (
    SELECT customer_id, max(order_date) AS last_order_date FROM reporting_orders GROUP BY ALL
)
SELECT customer_id, upper(name[1]) || lower(name[2:]) AS proper_name,
       CASE WHEN regexp_full_match(digits, '[0-9]{10}')
            THEN '(' || digits[1:3] || ') ' || digits[4:6] || '-' || digits[7:]
       END AS formatted_phone,
       total_orders, total_order_amount, last_order_date
FROM summary LEFT JOIN latest USING (customer_id)
