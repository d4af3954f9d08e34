-- One row per restaurant update.
SELECT
    restaurant_id, restaurant_name, update_type, is_accepting_orders, average_prep_time_minutes, rating,
    total_reviews, event_time AS update_timestamp
FROM {{food/parsed_updates}}
