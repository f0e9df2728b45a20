-- Per column of a table: its rows, nulls, empty texts and characters.
SELECT '$input' AS table_name, column_name, len(lengths) AS row_count,
       len(lengths) - list_count(lengths) AS null_count,
       len([n FOR n IN lengths IF n = 0]) AS empty_count,
       coalesce(list_sum(lengths), 0)::BIGINT AS character_count
FROM (SELECT coalesce(list(length(COLUMNS(*)::VARCHAR)), []) FROM $input)
UNPIVOT (lengths FOR column_name IN (COLUMNS(*)))
