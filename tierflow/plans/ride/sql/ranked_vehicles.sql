-- Every record of vehicles with its id and a number that is higher for newer records.
SELECT
    *,
    vehicle_id AS id,
    row_number() OVER (ORDER BY
        last_updated_timestamp NULLS FIRST,
        drop_no NULLS FIRST,
        vehicle_id NULLS FIRST,
        license_plate NULLS FIRST,
        model NULLS FIRST,
        make NULLS FIRST,
        year NULLS FIRST,
        vehicle_type NULLS FIRST
    ) AS recency
FROM ride_vehicles
