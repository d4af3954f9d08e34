-- One row per line of an order message.
SELECT
    order_id, event_time AS order_timestamp, event_time::DATE AS order_date, restaurant_id, restaurant_name,
    cuisine_type, city, item.item_id, item.name AS item_name, item.quantity, item.price,
    item.total AS item_total
FROM (SELECT *, unnest(items) AS item FROM {{food/parsed_orders}})
