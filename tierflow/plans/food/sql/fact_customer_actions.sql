-- Every customer action.
SELECT
    order_id, customer_id, action_type, event_time AS action_timestamp, food_rating, delivery_rating,
    complaint_category, cancellation_reason
FROM {{food/parsed_actions}}
