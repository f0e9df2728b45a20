SELECT lower(trim(first_name, ' ')) AS first_name_normalized,
       lower(trim(last_name, ' ')) AS last_name_normalized,
       lower(trim(email, ' ')) AS email_normalized,
       count(*) AS duplicate_count
FROM legacy_customers
GROUP BY ALL
HAVING duplicate_count >= 2
