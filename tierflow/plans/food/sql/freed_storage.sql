-- The rows of each table of the food job after cleaning, and after dropping bronze. No file holds any others.
SELECT stage, layer, table_name, remaining AS row_count, remaining AS stored_rows
FROM (
    SELECT *, if(stage = 'dropped' AND layer = 'bronze', 0, row_count) AS remaining
    FROM (SELECT *, unnest(['cleaned', 'dropped']) AS stage FROM {{food/whole_job}})
)
