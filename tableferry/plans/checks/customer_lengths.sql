-- The lengths of all values in each text column of a customer table.
SELECT '$input' AS table_name,
       unnest(['first_name', 'last_name', 'email', 'phone', 'city', 'state', 'created_date'])
           AS column_name,
       unnest([50, 50, 100, 50, 50, 50, 20]) AS declared_width,
       unnest([list(first_name), list(last_name), list(email), list(phone), list(city),
               list(state), list(created_date)]) AS lengths
FROM (SELECT length(rtrim(COLUMNS(*)::VARCHAR, ' ')) FROM $input)
