WITH named AS (
    SELECT customer_id, city, state, lower(first_name || ' ' || last_name) AS name
    FROM reporting_customers
    WHERE first_name <> 'Unknown' AND last_name <> 'Unknown'
), near AS (
    -- levenshtein() counts bytes, of which one character has four at most.
    SELECT a.customer_id AS customer_id_a, b.customer_id AS customer_id_b, a.name AS x, b.name AS y
    FROM named AS a JOIN named AS b USING (city, state)
    WHERE a.customer_id < b.customer_id AND levenshtein(a.name, b.name) <= 4
)
SELECT customer_id_a, customer_id_b, (x <> y)::INTEGER AS edit_distance
FROM near
WHERE list_bool_or([
    x[:i] = y[:i] AND (x[i + 2:] IN (y[i + 1:], y[i + 2:]) OR x[i + 1:] = y[i + 2:])
    FOR i IN range(length(x) + 1)
])
