-- Every record of trips with its id and a number that is higher for newer records.
SELECT
    *,
    trip_id AS id,
    row_number() OVER (ORDER BY
        last_updated_timestamp NULLS FIRST,
        drop_no NULLS FIRST,
        trip_id NULLS FIRST,
        driver_id NULLS FIRST,
        customer_id NULLS FIRST,
        vehicle_id NULLS FIRST,
        trip_start_time NULLS FIRST,
        trip_end_time NULLS FIRST,
        start_location NULLS FIRST,
        end_location NULLS FIRST,
        distance_km NULLS FIRST,
        fare_amount NULLS FIRST,
        payment_method NULLS FIRST,
        trip_status NULLS FIRST
    ) AS recency
FROM ride_trips
