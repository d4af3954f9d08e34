-- Each restaurant's latest update.
SELECT
    restaurant_id, restaurant_name, average_prep_time_minutes, rating, total_reviews, is_accepting_orders,
    update_type, event_time AS update_timestamp
FROM {{food/parsed_updates}}
QUALIFY 1 = row_number() OVER (PARTITION BY restaurant_id ORDER BY
    event_time DESC NULLS LAST,
    restaurant_name DESC NULLS LAST,
    average_prep_time_minutes DESC NULLS LAST,
    rating DESC NULLS LAST,
    total_reviews DESC NULLS LAST,
    is_accepting_orders DESC NULLS LAST,
    update_type DESC NULLS LAST
)
