-- Every field of every data line with the types of which it is a valid value.
SELECT
    *,
    [
        if(try_cast(regexp_extract(field, '^[+-]?\d+$') AS INTEGER) IS NULL, '', 'INTEGER'),
        if(try_cast(regexp_extract(field, '^[+-]?\d+$') AS BIGINT) IS NULL, '', 'BIGINT'),
        if(try_cast(regexp_extract(field, '^[+-]?[\d.]+$') AS DOUBLE) IS NULL, '', 'DOUBLE'),
        if(try_cast(regexp_extract(field, '^\d{4}-\d\d-\d\d$') AS DATE) IS NULL, '', 'DATE'),
        if(try_cast(regexp_extract(field, '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d$') AS TIMESTAMP) IS NULL, '', 'TIMESTAMP'),
        if(lower(field) IN ('true', 'false'), 'BOOLEAN', ''),
        'VARCHAR'
    ] AS fits
FROM (
    SELECT *, unnest(fields) AS field, generate_subscripts(fields, 1)::INTEGER AS column_no
    FROM {{quality/csv_lines}}
    WHERE is_data
)
