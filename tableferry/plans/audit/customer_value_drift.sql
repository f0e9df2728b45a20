SELECT * FROM (
    SELECT customer_id,
           unnest(['first_name', 'last_name', 'email', 'phone', 'city', 'state', 'created_date'])
               AS column_name,
           unnest([clean_first_name, clean_last_name, clean_email, clean_phone, clean_city,
                   clean_state, clean_created_date::VARCHAR]) AS expected_value,
           unnest([t.first_name, t.last_name, t.email, t.phone, t.city, t.state,
                   t.created_date::VARCHAR]) AS target_value
    FROM (
        FROM {{cleansed_customers(legacy_customers)}}
        QUALIFY count(*) OVER (PARTITION BY customer_id) = 1
    )
    JOIN reporting_customers AS t USING (customer_id)
)
WHERE expected_value IS DISTINCT FROM target_value
