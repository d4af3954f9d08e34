-- Every order message with its declared fields; those of the wrong JSON type are null.
SELECT
    message_id, published_at, value, doc,
    doc->>'$.order_id' AS order_id,
    doc->>'$.customer_id' AS customer_id,
    doc->>'$.restaurant_id' AS restaurant_id,
    doc->>'$.restaurant_name' AS restaurant_name,
    doc->>'$.cuisine_type' AS cuisine_type,
    doc->>'$.city' AS city,
    try_cast(regexp_extract(doc->>'$.timestamp', '^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?$') AS TIMESTAMP)
        AS event_time,
    if(json_type(doc, '$.items') = 'ARRAY',
    list_transform(json_extract(doc, '$.items[*]'), lambda item: if(item LIKE '{%', {
        'item_id': item->>'$.item_id',
        'name': item->>'$.name',
        'quantity': if(json_type(item, '$.quantity') LIKE '%BIGINT', try_cast(item->>'$.quantity' AS INTEGER), NULL),
        'price': if(json_type(item, '$.price') != 'VARCHAR', try_cast(item->>'$.price' AS DOUBLE), NULL),
        'total': if(json_type(item, '$.total') != 'VARCHAR', try_cast(item->>'$.total' AS DOUBLE), NULL)
    }, NULL)), NULL) AS items,
    if(json_type(doc, '$.subtotal') != 'VARCHAR', try_cast(doc->>'$.subtotal' AS DOUBLE), NULL) AS subtotal,
    if(json_type(doc, '$.delivery_fee') != 'VARCHAR', try_cast(doc->>'$.delivery_fee' AS DOUBLE), NULL)
        AS delivery_fee,
    if(json_type(doc, '$.taxes') != 'VARCHAR', try_cast(doc->>'$.taxes' AS DOUBLE), NULL) AS taxes,
    if(json_type(doc, '$.total_amount') != 'VARCHAR', try_cast(doc->>'$.total_amount' AS DOUBLE), NULL)
        AS total_amount,
    doc->>'$.delivery_address.street' AS delivery_street,
    doc->>'$.delivery_address.city' AS delivery_city,
    doc->>'$.delivery_address.zip' AS delivery_zip,
    doc->>'$.payment_method' AS payment_method
FROM (SELECT *, try_cast(value AS JSON) AS doc FROM order_messages)
