SELECT customer_id,
       upper(first[1]) || lower(first[2:]) AS proper_first_name,
       upper(last[1]) || lower(last[2:]) AS proper_last_name,
       upper(town[1]) || lower(town[2:]) AS proper_city
FROM (
    SELECT customer_id, trim(first_name, ' ') AS first, trim(last_name, ' ') AS last,
           trim(city, ' ') AS town
    FROM customer_refresh
)
