WITH RECURSIVE held AS (
    FROM (
        SELECT DISTINCT customer_id, unnest([clean_email, clean_phone]) AS contact
        FROM {{cleansed_customers(legacy_customers)}}
    )
    WHERE contact IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY contact) <= 50
), reach(customer_id, other) AS (
    SELECT customer_id, customer_id FROM legacy_customers
    UNION
    SELECT reach.customer_id, there.customer_id
    FROM reach
    JOIN held AS here ON here.customer_id = reach.other
    JOIN held AS there ON there.contact = here.contact
)
SELECT customer_id, min(other) AS cluster_id, count(*) AS cluster_size
FROM reach
GROUP BY customer_id
