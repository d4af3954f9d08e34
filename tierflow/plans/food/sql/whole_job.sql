-- The row count of each table of the food job.
SELECT * FROM (
    SELECT 'bronze', 'raw_orders', count(*) FROM order_messages
    UNION ALL SELECT 'bronze', 'raw_delivery_status', count(*) FROM status_messages
    UNION ALL SELECT 'bronze', 'raw_restaurant_updates', count(*) FROM restaurant_messages
    UNION ALL SELECT 'bronze', 'raw_customer_actions', count(*) FROM action_messages
    UNION ALL SELECT 'silver', 'orders', count(*) FROM {{food/silver_orders}}
    UNION ALL SELECT 'silver', 'order_items', count(*) FROM {{food/silver_order_items}}
    UNION ALL SELECT 'silver', 'delivery_status', count(*) FROM {{food/silver_delivery_status}}
    UNION ALL SELECT 'silver', 'restaurant_updates', count(*) FROM {{food/silver_restaurant_updates}}
    UNION ALL SELECT 'silver', 'customer_actions', count(*) FROM {{food/silver_customer_actions}}
    UNION ALL SELECT 'gold', 'dim_customers', count(*) FROM {{food/dim_customers}}
    UNION ALL SELECT 'gold', 'dim_restaurant', count(*) FROM {{food/dim_restaurant}}
    UNION ALL SELECT 'gold', 'fact_orders', count(*) FROM {{food/fact_orders}}
    UNION ALL SELECT 'gold', 'fact_order_items', count(*) FROM {{food/fact_order_items}}
    UNION ALL SELECT 'gold', 'fact_delivery_status', count(*) FROM {{food/fact_delivery_status}}
    UNION ALL SELECT 'gold', 'fact_customer_actions', count(*) FROM {{food/fact_customer_actions}}
) AS counts (layer, table_name, row_count)
