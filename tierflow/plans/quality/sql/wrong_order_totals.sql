-- Amounts in order messages that do not add up.
WITH parsed AS {{food/parsed_orders}},
amounts (message_id, order_id, rule_name, item_no, stated, expected) AS (
    SELECT message_id, order_id, 'item_total', place::INTEGER, item.total, item.quantity * item.price
    FROM (SELECT *, unnest(items) AS item, generate_subscripts(items, 1) AS place FROM parsed)
    UNION ALL
    SELECT message_id, order_id, 'subtotal', 0, subtotal, coalesce(list_sum(totals), 0)
    FROM (SELECT *, [item.total FOR item IN items] AS totals FROM parsed)
    WHERE list_count(totals) = len(totals)
    UNION ALL
    SELECT message_id, order_id, 'taxes', 0, taxes, 0.05 * subtotal FROM parsed
    UNION ALL
    SELECT message_id, order_id, 'total_amount', 0, total_amount, subtotal + delivery_fee + taxes FROM parsed
)
SELECT * FROM amounts WHERE abs(stated - expected) > 0.006
