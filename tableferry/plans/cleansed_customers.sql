-- Raw customers with the cleansed value of every text column beside it.
SELECT
    * EXCLUDE (first, last, town, digits, day),
    coalesce(upper(first[1]) || lower(first[2:]), 'Unknown') AS clean_first_name,
    coalesce(upper(last[1]) || lower(last[2:]), 'Unknown') AS clean_last_name,
    CASE WHEN trim(email, ' ') LIKE '%_@__%.__%' THEN lower(trim(email, ' ')) END AS clean_email,
    CASE WHEN regexp_full_match(digits, '[0-9]{10}')
         THEN '(' || digits[1:3] || ') ' || digits[4:6] || '-' || digits[7:] END AS clean_phone,
    upper(town[1]) || lower(town[2:]) AS clean_city,
    rpad(upper(nullif(trim(state, ' '), '')), 2, ' ') AS clean_state,
    day AS clean_created_date,
    coalesce(greatest(length(first), length(last), length(town)) > 50
             OR length(clean_email) > 100, false) AS is_too_long
FROM (
    SELECT
        raw.*,
        nullif(trim(first_name, ' '), '') AS first,
        nullif(trim(last_name, ' '), '') AS last,
        nullif(trim(city, ' '), '') AS town,
        regexp_replace(phone, '[(). -]', '', 'g') AS digits,
        {{parsed_date(created_date)}} AS day
    FROM $input AS raw
)
