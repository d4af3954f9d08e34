-- Every action message with its declared fields; those of the wrong JSON type are null.
SELECT
    message_id, published_at, value, doc,
    doc->>'$.order_id' AS order_id,
    doc->>'$.customer_id' AS customer_id,
    try_cast(regexp_extract(doc->>'$.timestamp', '^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?$') AS TIMESTAMP)
        AS event_time,
    doc->>'$.action_type' AS action_type,
    if(json_type(doc, '$.food_rating') LIKE '%BIGINT', try_cast(doc->>'$.food_rating' AS INTEGER), NULL)
        AS food_rating,
    if(json_type(doc, '$.delivery_rating') LIKE '%BIGINT', try_cast(doc->>'$.delivery_rating' AS INTEGER), NULL)
        AS delivery_rating,
    doc->>'$.complaint_category' AS complaint_category,
    doc->>'$.cancellation_reason' AS cancellation_reason
FROM (SELECT *, try_cast(value AS JSON) AS doc FROM action_messages)
