-- The current trips with the ids of the dimension versions that were valid at their start.
SELECT
    trip_id, trip_start_time, trip_status, distance_km, fare_amount,
    c.scd_id AS customer_scd_id, d.scd_id AS driver_scd_id, v.scd_id AS vehicle_scd_id
FROM {{ride/fact_trips}} AS t
LEFT JOIN {{ride/dim_customers}} AS c
    ON c.customer_id = t.customer_id AND c.valid_from <= trip_start_time AND trip_start_time < c.valid_to
LEFT JOIN {{ride/dim_drivers}} AS d
    ON d.driver_id = t.driver_id AND d.valid_from <= trip_start_time AND trip_start_time < d.valid_to
LEFT JOIN {{ride/dim_vehicles}} AS v
    ON v.vehicle_id = t.vehicle_id AND v.valid_from <= trip_start_time AND trip_start_time < v.valid_to
WHERE t.valid_to = TIMESTAMP '9999-12-31'
