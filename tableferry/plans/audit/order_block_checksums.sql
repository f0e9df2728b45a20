-- Compares the blocks' rows themselves, where the job compares checksums.
WITH sides AS (
    SELECT true AS in_source, * FROM {{loadable_orders(reporting_customers)}}
    UNION ALL
    SELECT false, * EXCLUDE (load_date) FROM reporting_orders
), versions AS (
    SELECT order_id, count(*) FILTER (in_source) AS sent, count(*) FILTER (NOT in_source) AS kept
    FROM sides
    GROUP BY order_id, customer_id, order_date, order_amount, order_status
)
SELECT order_id & -64 AS block_start, sum(sent)::BIGINT AS source_count,
       sum(kept)::BIGINT AS target_count,
       CASE WHEN target_count = 0 THEN 'source_only' WHEN source_count = 0 THEN 'target_only'
            WHEN bool_and(sent = kept) THEN 'equal' ELSE 'different' END AS outcome
FROM versions
GROUP BY block_start
