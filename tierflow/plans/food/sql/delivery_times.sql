-- When each order was first reported as delivered.
SELECT order_id, min(event_time) AS delivered_at
FROM {{food/parsed_statuses}}
WHERE status = 'DELIVERED'
GROUP BY order_id
