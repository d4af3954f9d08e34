-- Orders and sales per city and hour.
SELECT
    date_trunc('hour', event_time) AS window_start, city,
    count(*) AS orders, coalesce(sum(total_amount), 0) AS gross_sales
FROM (SELECT DISTINCT order_id, event_time, city, total_amount FROM {{food/parsed_orders}})
WHERE order_id IS NOT NULL AND event_time IS NOT NULL
GROUP BY ALL
