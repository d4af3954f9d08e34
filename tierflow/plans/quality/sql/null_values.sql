-- The nulls in every column of the bronze ride tables.
WITH filled AS (
    SELECT 'ride_customers' AS table_name, count(*) AS row_count, count(COLUMNS(* EXCLUDE (drop_no)))
    FROM ride_customers
    UNION ALL BY NAME
    SELECT 'ride_drivers' AS table_name, count(*) AS row_count, count(COLUMNS(* EXCLUDE (drop_no)))
    FROM ride_drivers
    UNION ALL BY NAME
    SELECT 'ride_locations' AS table_name, count(*) AS row_count, count(COLUMNS(* EXCLUDE (drop_no)))
    FROM ride_locations
    UNION ALL BY NAME
    SELECT 'ride_payments' AS table_name, count(*) AS row_count, count(COLUMNS(* EXCLUDE (drop_no)))
    FROM ride_payments
    UNION ALL BY NAME
    SELECT 'ride_trips' AS table_name, count(*) AS row_count, count(COLUMNS(* EXCLUDE (drop_no)))
    FROM ride_trips
    UNION ALL BY NAME
    SELECT 'ride_vehicles' AS table_name, count(*) AS row_count, count(COLUMNS(* EXCLUDE (drop_no)))
    FROM ride_vehicles
)
SELECT table_name, column_name, row_count, row_count - present AS null_count, row_count = present AS passed
FROM (UNPIVOT filled ON COLUMNS(* EXCLUDE (table_name, row_count)) INTO NAME column_name VALUE present)
