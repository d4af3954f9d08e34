-- The first message of each order.
SELECT *
FROM {{food/parsed_orders}}
WHERE order_id IS NOT NULL
QUALIFY message_id = min(message_id) OVER (PARTITION BY order_id)
