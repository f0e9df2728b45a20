SELECT customer_id, phone, clean_phone AS formatted_phone
FROM {{cleansed_customers(customer_refresh)}}
