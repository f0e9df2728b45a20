SELECT customer_id, phone, length(rtrim(phone, ' '))::INTEGER AS phone_length,
       CASE
           WHEN phone IS NULL THEN 'NULL'
           WHEN rtrim(phone, ' ') SIMILAR TO '(?s)\(.{3}\) .{3}-.{4}' THEN 'Format: (555) 123-4567'
           WHEN rtrim(phone, ' ') SIMILAR TO '(?s).{3}-.{3}-.{4}' THEN 'Format: 555-123-4567'
           WHEN rtrim(phone, ' ') SIMILAR TO '(?s).{3}\..{3}\..{4}' THEN 'Format: 555.123.4567'
           WHEN phone SIMILAR TO '\d*' THEN 'Format: Digits only'
           ELSE 'Format: Other/Unrecognized'
       END AS phone_format
FROM legacy_customers
ORDER BY phone_format
