SELECT contact, count(DISTINCT customer_id) AS customer_count, min(customer_id) AS first_customer_id
FROM (
    SELECT customer_id, unnest([clean_email, clean_phone]) AS contact
    FROM {{cleansed_customers(legacy_customers)}}
)
WHERE contact IS NOT NULL
GROUP BY contact
HAVING customer_count > 50
