-- Every restaurant message with its declared fields; those of the wrong JSON type are null.
SELECT
    message_id, published_at, value, doc,
    doc->>'$.restaurant_id' AS restaurant_id,
    doc->>'$.restaurant_name' AS restaurant_name,
    try_cast(regexp_extract(doc->>'$.timestamp', '^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?$') AS TIMESTAMP)
        AS event_time,
    doc->>'$.update_type' AS update_type,
    if(json_type(doc, '$.is_accepting_orders') = 'BOOLEAN', (doc->>'$.is_accepting_orders') = 'true', NULL)
        AS is_accepting_orders,
    if(json_type(doc, '$.average_prep_time_minutes') LIKE '%BIGINT',
        try_cast(doc->>'$.average_prep_time_minutes' AS INTEGER), NULL) AS average_prep_time_minutes,
    if(json_type(doc, '$.rating') != 'VARCHAR', try_cast(doc->>'$.rating' AS DOUBLE), NULL) AS rating,
    if(json_type(doc, '$.total_reviews') LIKE '%BIGINT', try_cast(doc->>'$.total_reviews' AS INTEGER), NULL)
        AS total_reviews
FROM (SELECT *, try_cast(value AS JSON) AS doc FROM restaurant_messages)
