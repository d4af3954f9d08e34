-- The reports of completed deliveries.
SELECT * FROM {{food/fact_delivery_status}} WHERE status = 'DELIVERED'
