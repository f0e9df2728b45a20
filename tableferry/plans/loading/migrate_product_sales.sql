WITH roots AS (
    SELECT 'customer' AS table_name, [c_custkey] AS key, false AS is_orphan FROM customer
    UNION ALL SELECT 'part', [p_partkey], false FROM part
    UNION ALL SELECT 'supplier', [s_suppkey], false FROM supplier
), parents AS {{classed_rows(roots)}},
loaded AS (
    SELECT table_name, key[1] AS id FROM parents WHERE class = 'inserted'
), checked_orders AS (
    SELECT 'orders' AS table_name, [o_orderkey] AS key,
           NOT EXISTS (FROM loaded WHERE table_name = 'customer' AND id = o_custkey) AS is_orphan
    FROM orders
), sales AS {{classed_rows(checked_orders)}},
checked_lines AS (
    SELECT 'lineitem' AS table_name, [l_orderkey, l_linenumber, l_partkey] AS key,
           NOT EXISTS (FROM sales WHERE class = 'inserted' AND sales.key[1] = l_orderkey)
           OR NOT EXISTS (FROM loaded WHERE table_name = 'part' AND id = l_partkey)
           OR NOT EXISTS (FROM loaded WHERE table_name = 'supplier' AND id = l_suppkey) AS is_orphan
    FROM lineitem
), classed AS (
    FROM parents UNION ALL FROM sales UNION ALL FROM {{classed_rows(checked_lines)}}
)
SELECT table_name, count(class) AS source_count,
       count(*) FILTER (class = 'null_key') AS null_key,
       count(*) FILTER (class = 'orphan') AS orphan,
       count(*) FILTER (class = 'duplicate_key') AS duplicate_key,
       count(*) FILTER (class = 'inserted') AS inserted, inserted AS target_count
FROM unnest(['customer', 'part', 'supplier', 'orders', 'lineitem']) AS names (table_name)
LEFT JOIN classed USING (table_name)
GROUP BY table_name
