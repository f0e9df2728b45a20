SELECT customer_id, email
FROM legacy_customers
WHERE regexp_full_match(email, '(?s).+@.{2,}\..{2,}') IS NOT TRUE
