-- One row per customer action.
SELECT
    order_id, customer_id, action_type, food_rating, delivery_rating, complaint_category,
    cancellation_reason, event_time AS action_timestamp
FROM {{food/parsed_actions}}
