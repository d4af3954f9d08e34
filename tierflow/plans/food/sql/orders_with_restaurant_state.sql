-- Each order with its restaurant's last update up to that moment.
SELECT
    order_id, placed.restaurant_id, placed.event_time AS order_timestamp, updates.event_time AS update_timestamp,
    is_accepting_orders, average_prep_time_minutes, rating, is_accepting_orders IS FALSE AS while_closed
FROM {{food/placed_orders}} AS placed
LEFT JOIN {{food/parsed_updates}} AS updates
    ON placed.restaurant_id = updates.restaurant_id AND updates.event_time <= placed.event_time
QUALIFY 1 = row_number() OVER (PARTITION BY order_id ORDER BY updates.event_time DESC, updates.message_id DESC)
