WITH bare AS (
    SELECT *, trim(raw_date, e' \t\r\n') AS text, string_split(text, '/') AS part
    FROM {{invalid_dates}}
), options AS (
    SELECT *, CASE
        WHEN {{parsed_date(text)}} IS NOT NULL THEN ['stray_white_space', text]
        WHEN text SIMILAR TO '\S+[ T]\d\d?:\d\d(:\d\d(\.\d+)?)?'
            THEN ['time_dropped', regexp_replace(text, '[ T][\d:.]+$', '')]
        WHEN text SIMILAR TO '\d{8}' THEN ['compact', concat_ws('-', text[:4], text[5:6], text[7:])]
        WHEN text SIMILAR TO '\d\d?/\d\d?/\d\d'
            THEN ['two_digit_year', text[:-3] || if(part[3] < '50', '20', '19') || part[3]]
        WHEN text SIMILAR TO '\d\d?/\d\d?/\d{4}'
            THEN ['day_first', concat_ws('/', part[2], part[1], part[3])]
    END AS choice, choice[2] AS rewritten
    FROM bare
)
SELECT entity, row_key, raw_date, choice[1] AS reading, {{parsed_date(rewritten)}} AS suggested_date
FROM options
WHERE suggested_date IS NOT NULL
