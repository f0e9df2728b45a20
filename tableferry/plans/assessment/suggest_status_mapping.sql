WITH texts AS (
    SELECT lower(trim(order_status, ' ')) AS status_text, count(*) AS row_count
    FROM {{cleansed_orders(legacy_orders)}}
    WHERE trim(order_status, ' ') <> '' AND clean_order_status IS NULL
    GROUP BY ALL
), distances AS (
    -- levenshtein() counts bytes, so characters outside ASCII are first reduced to one each.
    SELECT *, levenshtein(regexp_replace(status_text, '[^ -~]', '?', 'g'), lower(status)) AS edits
    FROM (SELECT *, unnest(['Completed', 'Pending', 'Shipped', 'Cancelled']) AS status FROM texts)
)
SELECT status_text, row_count,
       first(status ORDER BY edits, status) FILTER (edits <= 2) AS suggested_status,
       min(edits) FILTER (edits <= 2)::INTEGER AS edit_distance
FROM distances
GROUP BY ALL
