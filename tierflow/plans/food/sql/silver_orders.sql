-- One row per order message.
SELECT
    order_id, customer_id, restaurant_id, restaurant_name, cuisine_type, city, items, subtotal,
    delivery_fee, taxes, total_amount, payment_method, event_time AS order_timestamp,
    event_time::DATE AS order_date, delivery_street, delivery_city, delivery_zip
FROM {{food/parsed_orders}}
