-- The messages of all four topics with their event time.
SELECT 'order_messages' AS table_name, published_at, value, doc, event_time FROM {{food/parsed_orders}}
UNION ALL SELECT 'status_messages', published_at, value, doc, event_time FROM {{food/parsed_statuses}}
UNION ALL SELECT 'restaurant_messages', published_at, value, doc, event_time FROM {{food/parsed_updates}}
UNION ALL SELECT 'action_messages', published_at, value, doc, event_time FROM {{food/parsed_actions}}
