-- Every order line.
SELECT
    order_id, item.item_id, item.name AS item_name, item.price, item.quantity, item.total,
    event_time AS order_timestamp
FROM (SELECT *, unnest(items) AS item FROM {{food/parsed_orders}})
