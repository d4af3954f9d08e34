-- Data lines that do not fit their entity's schema.
WITH schemas (entity, declared) AS (VALUES
    ('customers', [
        'customer_id BIGINT', 'first_name VARCHAR', 'last_name VARCHAR', 'email VARCHAR',
        'phone_number VARCHAR', 'city VARCHAR', 'signup_date DATE', 'last_updated_timestamp TIMESTAMP'
    ]),
    ('drivers', [
        'driver_id BIGINT', 'first_name VARCHAR', 'last_name VARCHAR', 'phone_number VARCHAR',
        'vehicle_id BIGINT', 'driver_rating DOUBLE', 'city VARCHAR', 'last_updated_timestamp TIMESTAMP'
    ]),
    ('locations', [
        'location_id BIGINT', 'city VARCHAR', 'state VARCHAR', 'country VARCHAR', 'latitude DOUBLE',
        'longitude DOUBLE', 'last_updated_timestamp TIMESTAMP'
    ]),
    ('payments', [
        'payment_id BIGINT', 'trip_id BIGINT', 'customer_id BIGINT', 'payment_method VARCHAR',
        'payment_status VARCHAR', 'amount DOUBLE', 'transaction_time TIMESTAMP',
        'last_updated_timestamp TIMESTAMP'
    ]),
    ('trips', [
        'trip_id BIGINT', 'driver_id BIGINT', 'customer_id BIGINT', 'vehicle_id BIGINT',
        'trip_start_time TIMESTAMP', 'trip_end_time TIMESTAMP', 'start_location VARCHAR',
        'end_location VARCHAR', 'distance_km DOUBLE', 'fare_amount DOUBLE', 'payment_method VARCHAR',
        'trip_status VARCHAR', 'last_updated_timestamp TIMESTAMP'
    ]),
    ('vehicles', [
        'vehicle_id BIGINT', 'license_plate VARCHAR', 'model VARCHAR', 'make VARCHAR', 'year INTEGER',
        'vehicle_type VARCHAR', 'last_updated_timestamp TIMESTAMP'
    ])
),
judged AS (
    SELECT
        line_id, entity, file_name, line_text,
        len(fields) - len(declared) AS surplus,
        arg_min(split_part(declared[column_no], ' ', 1), column_no)
            FILTER (field IS NOT NULL AND NOT list_contains(fits, split_part(declared[column_no], ' ', 2))) AS misfit
    FROM {{quality/csv_fields}} JOIN schemas USING (entity)
    GROUP BY ALL
)
SELECT
    line_id, entity, file_name,
    ['too_few_fields', 'bad_value', 'too_many_fields'][2 + sign(surplus)] AS reason,
    if(surplus = 0, misfit, NULL) AS column_name,
    line_text
FROM judged
WHERE surplus != 0 OR misfit IS NOT NULL
