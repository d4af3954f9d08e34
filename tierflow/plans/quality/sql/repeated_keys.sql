-- Values that occur more than once in a column meant to be unique.
SELECT test_name, key_value, count(*) AS row_count
FROM (
    SELECT 'orders.order_id', order_id FROM {{food/parsed_orders}}
    UNION ALL SELECT 'trips.trip_id', trip_id::VARCHAR FROM ride_trips
    UNION ALL SELECT 'customers.email', email FROM {{ride/newest_customers}}
    UNION ALL SELECT 'drivers.vehicle_id', vehicle_id::VARCHAR FROM {{ride/newest_drivers}}
) AS tested (test_name, key_value)
WHERE key_value IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
