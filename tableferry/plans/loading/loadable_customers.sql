-- What a load takes of the given customers: each id that comes once, unless one doesn't fit.
WITH single AS (
    FROM {{typed_customers($input)}} QUALIFY count(*) OVER (PARTITION BY customer_id) = 1
)
SELECT * EXCLUDE (is_too_long) FROM single QUALIFY NOT bool_or(is_too_long) OVER ()
