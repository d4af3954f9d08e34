-- Keys, amounts, time and payment method of every order message.
SELECT
    order_id, customer_id, restaurant_id, city, cuisine_type, total_amount, subtotal, taxes, delivery_fee,
    event_time AS order_timestamp, payment_method
FROM {{food/parsed_orders}}
