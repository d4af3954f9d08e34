-- Rows that name something that does not exist.
WITH placed AS {{food/parsed_orders}},
tested (test_name, id, known) AS (
    SELECT 'trips.customer_id', customer_id::VARCHAR, customer_id IN (SELECT customer_id FROM ride_customers)
    FROM ride_trips
    UNION ALL
    SELECT 'trips.driver_id', driver_id::VARCHAR, driver_id IN (SELECT driver_id FROM ride_drivers)
    FROM ride_trips
    UNION ALL
    SELECT 'trips.vehicle_id', vehicle_id::VARCHAR, vehicle_id IN (SELECT vehicle_id FROM ride_vehicles)
    FROM ride_trips
    UNION ALL
    SELECT 'payments.trip_id', trip_id::VARCHAR, trip_id IN (SELECT trip_id FROM ride_trips)
    FROM ride_payments
    UNION ALL
    SELECT 'status.order_id', order_id::VARCHAR, order_id IN (SELECT order_id FROM placed)
    FROM {{food/parsed_statuses}}
    UNION ALL
    SELECT 'actions.order_id', order_id::VARCHAR, order_id IN (SELECT order_id FROM placed)
    FROM {{food/parsed_actions}}
    UNION ALL
    SELECT 'orders.restaurant_id', restaurant_id::VARCHAR,
        restaurant_id IN (SELECT restaurant_id FROM {{food/parsed_updates}})
    FROM placed
),
tests AS (
    SELECT unnest([
        'trips.customer_id', 'trips.driver_id', 'trips.vehicle_id', 'payments.trip_id', 'status.order_id',
        'actions.order_id', 'orders.restaurant_id'
    ]) AS test_name
)
SELECT
    test_name,
    count(id) AS checked_rows,
    count(tested.test_name) - count(id) AS null_rows,
    count(id) FILTER (known IS NOT TRUE) AS orphan_rows,
    count(DISTINCT id) FILTER (known IS NOT TRUE) AS orphan_keys
FROM tests LEFT JOIN tested USING (test_name)
GROUP BY test_name
