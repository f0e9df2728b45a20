WITH absent AS (FROM legacy_customers ANTI JOIN reporting_customers USING (customer_id))
SELECT *, TIMESTAMPTZ '2025-07-01 02:00:00+00' AS load_date FROM {{loadable_customers(absent)}}
