-- Each trip with the versions that were valid when it started.
WITH trips AS {{ride/newest_trips}},
customer AS (
    SELECT trip_id, states.city AS customer_city, states.last_updated_timestamp AS customer_valid_from
    FROM trips JOIN {{ride/ranked_customers}} AS states USING (customer_id)
    WHERE states.last_updated_timestamp <= trip_start_time
    QUALIFY states.recency = max(states.recency) OVER (PARTITION BY trip_id)
),
driver AS (
    SELECT trip_id, states.driver_rating, states.last_updated_timestamp AS driver_valid_from
    FROM trips JOIN {{ride/ranked_drivers}} AS states USING (driver_id)
    WHERE states.last_updated_timestamp <= trip_start_time
    QUALIFY states.recency = max(states.recency) OVER (PARTITION BY trip_id)
),
vehicle AS (
    SELECT trip_id, states.vehicle_type, states.last_updated_timestamp AS vehicle_valid_from
    FROM trips JOIN {{ride/ranked_vehicles}} AS states USING (vehicle_id)
    WHERE states.last_updated_timestamp <= trip_start_time
    QUALIFY states.recency = max(states.recency) OVER (PARTITION BY trip_id)
)
SELECT *
FROM (SELECT trip_id, trip_start_time, fare_amount FROM trips)
LEFT JOIN customer USING (trip_id)
LEFT JOIN driver USING (trip_id)
LEFT JOIN vehicle USING (trip_id)
