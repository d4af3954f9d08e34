-- Each order's milestones, outcome and delivery time.
WITH milestones AS (
    SELECT
        order_id,
        min(event_time) FILTER (status = 'PLACED') AS placed_at,
        min(event_time) FILTER (status = 'CONFIRMED') AS confirmed_at,
        min(event_time) FILTER (status = 'PREPARING') AS preparing_at,
        min(event_time) FILTER (status = 'READY_FOR_PICKUP') AS ready_for_pickup_at,
        min(event_time) FILTER (status = 'PICKED_UP') AS picked_up_at,
        min(event_time) FILTER (status = 'OUT_FOR_DELIVERY') AS out_for_delivery_at,
        min(event_time) FILTER (status = 'DELIVERED') AS delivered_at
    FROM {{food/parsed_statuses}}
    GROUP BY order_id
),
cancellations AS (
    SELECT order_id, min(event_time) AS cancelled_at
    FROM {{food/parsed_actions}}
    WHERE action_type = 'CANCELLATION'
    GROUP BY order_id
)
SELECT
    order_id, restaurant_id, event_time AS ordered_at, milestones.* EXCLUDE (order_id), cancelled_at,
    if(delivered_at IS NOT NULL, 'delivered', if(cancelled_at IS NOT NULL, 'cancelled', 'open')) AS outcome,
    (epoch_us(delivered_at) - epoch_us(event_time)) / 6e7 AS delivery_minutes,
    (
        confirmed_at < greatest(placed_at)
        OR preparing_at < greatest(placed_at, confirmed_at)
        OR ready_for_pickup_at < greatest(placed_at, confirmed_at, preparing_at)
        OR picked_up_at < greatest(placed_at, confirmed_at, preparing_at, ready_for_pickup_at)
        OR out_for_delivery_at < greatest(placed_at, confirmed_at, preparing_at, ready_for_pickup_at, picked_up_at)
        OR delivered_at < greatest(
            placed_at, confirmed_at, preparing_at, ready_for_pickup_at, picked_up_at, out_for_delivery_at
        )
    ) IS TRUE AS out_of_order
FROM {{food/placed_orders}}
LEFT JOIN milestones USING (order_id)
LEFT JOIN cancellations USING (order_id)
