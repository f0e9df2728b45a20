SELECT entity, row_key, raw_date FROM {{source_dates}} WHERE raw_date IS NOT NULL AND parsed IS NULL
