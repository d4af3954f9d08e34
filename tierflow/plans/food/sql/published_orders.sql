-- The totals of each published cart, without the text of the message.
WITH carts AS (
    SELECT
        order_id,
        first(ordered_at ORDER BY line_no) AS order_timestamp,
        count(*)::INTEGER AS item_count,
        coalesce(sum(quantity * price::VARCHAR::DECIMAL(26, 2)), 0) AS net,
        first(delivery_fee ORDER BY line_no)::VARCHAR::DECIMAL(26, 2) AS fee
    FROM (SELECT DISTINCT * FROM cart_lines)
    GROUP BY order_id
)
SELECT
    order_id, order_timestamp, item_count,
    net::DOUBLE AS subtotal,
    round(net * 0.05, 2)::DOUBLE AS taxes,
    (net + fee + round(net * 0.05, 2))::DOUBLE AS total_amount
FROM carts
