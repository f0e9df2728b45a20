WITH known AS {{customer_load_dates}},
placed AS (
    SELECT order_id, refresh_date, (loaded_on <= refresh_date) IS NOT TRUE AS is_orphan
    FROM order_refresh LEFT JOIN known USING (customer_id)
), loaded AS (
    SELECT 'customers' AS entity, customer_id AS id, loaded_on FROM known
    UNION ALL
    SELECT 'orders', order_id, min(day) FROM (
        SELECT order_id, DATE '-infinity' AS day FROM reporting_orders
        UNION ALL
        SELECT order_id, refresh_date FROM placed WHERE order_id IS NOT NULL AND NOT is_orphan
        GROUP BY ALL HAVING count(*) = 1
    ) GROUP BY order_id
), delivered AS (
    SELECT 'customers' AS entity, customer_id AS id, refresh_date, false AS is_orphan, is_too_long
    FROM {{cleansed_customers(customer_refresh)}}
    UNION ALL
    SELECT 'orders', order_id, refresh_date, is_orphan, false FROM placed
), classed AS (
    SELECT entity, refresh_date,
           CASE
               WHEN id IS NULL THEN 'null_key'
               WHEN loaded_on < refresh_date THEN 'already_loaded'
               WHEN is_orphan THEN 'orphan'
               WHEN count(*) OVER (PARTITION BY entity, id, refresh_date, is_orphan) > 1
                   THEN 'duplicate_key'
               WHEN is_too_long THEN 'too_long'
               ELSE 'inserted'
           END AS class
    FROM delivered LEFT JOIN loaded USING (entity, id)
)
SELECT refresh_date, entity, count(*) AS source_count,
       count(*) FILTER (class = 'null_key') AS null_key,
       count(*) FILTER (class = 'already_loaded') AS already_loaded,
       count(*) FILTER (class = 'orphan') AS orphan,
       count(*) FILTER (class = 'duplicate_key') AS duplicate_key,
       count(*) FILTER (class = 'too_long') AS too_long,
       count(*) FILTER (class = 'inserted') AS inserted,
       (SELECT count(*) FROM loaded
        WHERE loaded.entity = classed.entity AND loaded_on <= classed.refresh_date) AS target_count
FROM classed
GROUP BY refresh_date, entity
