-- Every order once.
SELECT
    order_id, message_id, customer_id, restaurant_id, event_time AS order_timestamp, total_amount,
    len(items)::INTEGER AS item_count
FROM {{food/placed_orders}}
