-- Each placed order's first delivery within the hour.
SELECT placed.order_id, order_timestamp, min(event_time) AS delivered_at, count(event_time) > 0 AS on_time
FROM (SELECT DISTINCT order_id, event_time AS order_timestamp FROM {{food/parsed_orders}}) AS placed
LEFT JOIN (SELECT * FROM {{food/parsed_statuses}} WHERE status = 'DELIVERED') AS reports
    ON placed.order_id = reports.order_id
    AND event_time BETWEEN order_timestamp AND order_timestamp + INTERVAL 60 MINUTES
WHERE placed.order_id IS NOT NULL AND order_timestamp IS NOT NULL
GROUP BY ALL
