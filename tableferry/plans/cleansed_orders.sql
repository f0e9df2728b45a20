-- Raw orders with the cleansed value of every text column beside it.
SELECT
    * EXCLUDE (bare_amount),
    {{parsed_date(order_date)}} AS clean_order_date,
    {{parsed_number(bare_amount)}} AS clean_order_amount,
    CASE lower(trim(order_status, ' '))
        WHEN 'completed' THEN 'Completed'
        WHEN 'pending' THEN 'Pending'
        WHEN 'shipped' THEN 'Shipped'
        WHEN 'cancelled' THEN 'Cancelled'
    END AS clean_order_status
FROM (SELECT *, regexp_replace(order_amount, '[$, ]', '', 'g') AS bare_amount FROM $input)
