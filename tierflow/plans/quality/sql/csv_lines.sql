-- Every archived line with its fields, whether it holds data, and whether its file name was new.
SELECT
    *,
    list_transform(
        regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^,]*)', 1),
        lambda field: nullif(if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field), '')
    ) AS fields,
    line_id > min(line_id) OVER (PARTITION BY entity, drop_no, file_name)
        AND regexp_matches(line_text, '[^ \t\r\n]') AS is_data,
    drop_no = min(drop_no) OVER (PARTITION BY entity, file_name) AS in_new_file
FROM ride_csv_lines
