-- Orders with their cleansed values in place of the raw ones.
SELECT * EXCLUDE (clean_order_date, clean_order_amount, clean_order_status)
         REPLACE (clean_order_date AS order_date, clean_order_amount AS order_amount,
                  clean_order_status AS order_status)
FROM {{cleansed_orders($input)}}
