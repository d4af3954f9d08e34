-- Every record of locations with its id and a number that is higher for newer records.
SELECT
    *,
    location_id AS id,
    row_number() OVER (ORDER BY
        last_updated_timestamp NULLS FIRST,
        drop_no NULLS FIRST,
        location_id NULLS FIRST,
        city NULLS FIRST,
        state NULLS FIRST,
        country NULLS FIRST,
        latitude NULLS FIRST,
        longitude NULLS FIRST
    ) AS recency
FROM ride_locations
