-- Every message about an order.
SELECT *
FROM (
    SELECT 'order', message_id, order_id, 'ORDERED', customer_id, event_time FROM {{food/parsed_orders}}
    UNION ALL
    SELECT 'status', message_id, order_id, status, delivery_partner_id, event_time FROM {{food/parsed_statuses}}
    UNION ALL
    SELECT 'action', message_id, order_id, action_type, customer_id, event_time FROM {{food/parsed_actions}}
) AS log (source, message_id, order_id, event_type, actor_id, event_time)
WHERE order_id IS NOT NULL
