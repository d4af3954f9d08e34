-- Every record of drivers with its id and a number that is higher for newer records.
SELECT
    *,
    driver_id AS id,
    row_number() OVER (ORDER BY
        last_updated_timestamp NULLS FIRST,
        drop_no NULLS FIRST,
        driver_id NULLS FIRST,
        first_name NULLS FIRST,
        last_name NULLS FIRST,
        phone_number NULLS FIRST,
        vehicle_id NULLS FIRST,
        driver_rating NULLS FIRST,
        city NULLS FIRST
    ) AS recency
FROM ride_drivers
