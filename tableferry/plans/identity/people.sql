-- Loaded customers with the lowest id that shares their names and email.
SELECT *, if(email IS NULL, customer_id, min(customer_id) OVER (
    PARTITION BY lower(trim(first_name, ' ')), lower(trim(last_name, ' ')), lower(trim(email, ' '))
)) AS person_id
FROM reporting_customers
