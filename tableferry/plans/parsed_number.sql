-- A text's value in dollars and cents, if it is a plain number that fits.
CASE WHEN regexp_full_match(trim($input, ' '), '[+-]?(\d+\.?\d*|\.\d+)')
     THEN try_cast(trim($input, ' ') AS DECIMAL(10, 2)) END
