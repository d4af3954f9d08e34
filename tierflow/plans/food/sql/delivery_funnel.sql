-- How many of each city's orders get as far as each stage.
WITH stages AS {{food/stages}},
progress AS (
    SELECT order_id, list(stage_no) AS seen FROM {{food/parsed_statuses}} JOIN stages USING (status) GROUP BY order_id
),
counts AS (
    SELECT
        city, stage_no, status,
        count(*) AS orders,
        count(*) FILTER (list_max(seen) >= stage_no) AS reached,
        count(*) FILTER (list_contains(seen, stage_no)) AS reported
    FROM {{food/placed_orders}} LEFT JOIN progress USING (order_id), stages
    GROUP BY ALL
)
SELECT *, reached / nullif(coalesce(lag(reached) OVER (PARTITION BY city ORDER BY stage_no), orders), 0) AS conversion
FROM counts
