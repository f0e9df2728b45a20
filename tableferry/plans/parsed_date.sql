-- The real day that a text names in one of the four accepted layouts.
CASE WHEN NOT contains($input, '0000') AND regexp_full_match(
    trim($input, ' '),
    '\d{4}-\d\d?-\d\d?|\d\d?/\d\d?/\d{4}|\d{4}/\d\d?/\d\d?|\d\d?-[A-Za-z]{3}-\d{4}'
) THEN try_strptime(trim($input, ' '), ['%Y-%m-%d', '%m/%d/%Y', '%Y/%m/%d', '%d-%b-%Y'])::DATE END
