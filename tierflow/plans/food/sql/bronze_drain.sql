-- Every message under the name of its bronze table.
SELECT 'raw_orders' AS table_name, value FROM order_messages
UNION ALL SELECT 'raw_delivery_status' AS table_name, value FROM status_messages
UNION ALL SELECT 'raw_restaurant_updates' AS table_name, value FROM restaurant_messages
UNION ALL SELECT 'raw_customer_actions' AS table_name, value FROM action_messages
