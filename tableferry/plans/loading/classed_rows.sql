-- The class of each row that has a table name, its key as a list, and whether it is an orphan.
SELECT table_name, key,
       CASE WHEN list_count(key) < len(key) THEN 'null_key'
            WHEN is_orphan THEN 'orphan'
            WHEN count(*) OVER (PARTITION BY table_name, key, is_orphan) > 1 THEN 'duplicate_key'
            ELSE 'inserted' END AS class
FROM $input
