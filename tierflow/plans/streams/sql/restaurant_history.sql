-- One version of each restaurant per time of update.
SELECT
    restaurant_id,
    event_time AS valid_from,
    lead(event_time, 1, TIMESTAMP '9999-12-31') OVER (PARTITION BY restaurant_id ORDER BY event_time) AS valid_to,
    restaurant_name, is_accepting_orders, average_prep_time_minutes, rating
FROM (
    SELECT *
    FROM {{food/parsed_updates}}
    WHERE restaurant_id IS NOT NULL AND event_time IS NOT NULL
    QUALIFY message_id = max(message_id) OVER (PARTITION BY restaurant_id, event_time)
)
