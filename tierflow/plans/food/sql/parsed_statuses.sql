-- Every status message with its declared fields; those of the wrong JSON type are null.
SELECT
    message_id, published_at, value, doc,
    doc->>'$.order_id' AS order_id,
    doc->>'$.delivery_partner_id' AS delivery_partner_id,
    doc->>'$.delivery_partner_name' AS delivery_partner_name,
    doc->>'$.status' AS status,
    try_cast(regexp_extract(doc->>'$.timestamp', '^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?$') AS TIMESTAMP)
        AS event_time,
    if(json_type(doc, '$.location.latitude') != 'VARCHAR', try_cast(doc->>'$.location.latitude' AS DOUBLE), NULL)
        AS latitude,
    if(json_type(doc, '$.location.longitude') != 'VARCHAR', try_cast(doc->>'$.location.longitude' AS DOUBLE), NULL)
        AS longitude,
    if(json_type(doc, '$.estimated_delivery_minutes') LIKE '%BIGINT',
        try_cast(doc->>'$.estimated_delivery_minutes' AS INTEGER), NULL) AS estimated_delivery_minutes
FROM (SELECT *, try_cast(value AS JSON) AS doc FROM status_messages)
