-- Customers with their cleansed values in place of the raw ones.
SELECT * EXCLUDE (clean_first_name, clean_last_name, clean_email, clean_phone, clean_city,
                  clean_state, clean_created_date)
         REPLACE (clean_first_name AS first_name, clean_last_name AS last_name,
                  clean_email AS email, clean_phone AS phone, clean_city AS city,
                  clean_state AS state, clean_created_date AS created_date)
FROM {{cleansed_customers($input)}}
