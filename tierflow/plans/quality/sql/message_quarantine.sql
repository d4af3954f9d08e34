-- Unusable messages with the first reason that applies.
WITH judged (table_name, message_id, value, doc, id, event_time, mistyped) AS (
    SELECT 'order_messages', message_id, value, doc, order_id, event_time,
        json_type(doc, '$.subtotal') != 'NULL' AND subtotal IS NULL
        OR json_type(doc, '$.delivery_fee') != 'NULL' AND delivery_fee IS NULL
        OR json_type(doc, '$.taxes') != 'NULL' AND taxes IS NULL
        OR json_type(doc, '$.total_amount') != 'NULL' AND total_amount IS NULL
        OR json_type(doc, '$.delivery_address') NOT IN ('NULL', 'OBJECT')
        OR json_type(doc, '$.items') NOT IN ('NULL', 'ARRAY')
        OR list_bool_or([kind NOT IN ('NULL', 'OBJECT') FOR kind IN json_type(doc, '$.items[*]')])
        OR list_count(doc->>'$.items[*].quantity') > list_count([item.quantity FOR item IN items])
        OR list_count(doc->>'$.items[*].price') > list_count([item.price FOR item IN items])
        OR list_count(doc->>'$.items[*].total') > list_count([item.total FOR item IN items])
    FROM {{food/parsed_orders}}
    UNION ALL
    SELECT 'status_messages', message_id, value, doc, order_id, event_time,
        json_type(doc, '$.location') NOT IN ('NULL', 'OBJECT')
        OR json_type(doc, '$.location.latitude') != 'NULL' AND latitude IS NULL
        OR json_type(doc, '$.location.longitude') != 'NULL' AND longitude IS NULL
        OR json_type(doc, '$.estimated_delivery_minutes') != 'NULL' AND estimated_delivery_minutes IS NULL
    FROM {{food/parsed_statuses}}
    UNION ALL
    SELECT 'restaurant_messages', message_id, value, doc, restaurant_id, event_time,
        json_type(doc, '$.is_accepting_orders') != 'NULL' AND is_accepting_orders IS NULL
        OR json_type(doc, '$.average_prep_time_minutes') != 'NULL' AND average_prep_time_minutes IS NULL
        OR json_type(doc, '$.rating') != 'NULL' AND rating IS NULL
        OR json_type(doc, '$.total_reviews') != 'NULL' AND total_reviews IS NULL
    FROM {{food/parsed_updates}}
    UNION ALL
    SELECT 'action_messages', message_id, value, doc, order_id, event_time,
        json_type(doc, '$.food_rating') != 'NULL' AND food_rating IS NULL
        OR json_type(doc, '$.delivery_rating') != 'NULL' AND delivery_rating IS NULL
    FROM {{food/parsed_actions}}
)
SELECT
    table_name,
    message_id,
    CASE
        WHEN regexp_full_match(coalesce(value, ''), '[ \t\r\n]*') THEN 'empty'
        WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
        WHEN mistyped THEN 'wrong_type'
        WHEN id IS NULL THEN 'missing_id'
        WHEN event_time IS NULL THEN 'bad_timestamp'
    END AS reason,
    value
FROM judged
WHERE reason IS NOT NULL
