WITH winners AS (
    SELECT DISTINCT ON (customer_id)
           customer_id, first_name, last_name, email, phone, city, state, created_date
    FROM {{typed_customers(customer_refresh)}}
    WHERE customer_id IS NOT NULL AND NOT is_too_long
    ORDER BY extracted_at DESC, first_name DESC, last_name DESC, email DESC NULLS LAST,
             phone DESC NULLS LAST, city DESC NULLS LAST, state DESC NULLS LAST,
             created_date DESC NULLS LAST
), changes AS (
    FROM winners EXCEPT SELECT * EXCLUDE (load_date) FROM reporting_customers
)
SELECT *, 'kept' AS merge_action FROM reporting_customers ANTI JOIN changes USING (customer_id)
UNION ALL
SELECT *, TIMESTAMPTZ '2025-07-10 02:00:00+00',
       if(customer_id IN (SELECT customer_id FROM reporting_customers), 'updated', 'inserted')
FROM changes
