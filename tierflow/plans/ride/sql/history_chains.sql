-- The versions of each gold table and the faults in their sequence.
WITH versions AS (
    SELECT 'dim_customers' AS table_name, customer_id AS id, valid_from, valid_to FROM {{ride/dim_customers}}
    UNION ALL SELECT 'dim_drivers', driver_id, valid_from, valid_to FROM {{ride/dim_drivers}}
    UNION ALL SELECT 'dim_locations', location_id, valid_from, valid_to FROM {{ride/dim_locations}}
    UNION ALL SELECT 'dim_payments', payment_id, valid_from, valid_to FROM {{ride/dim_payments}}
    UNION ALL SELECT 'dim_vehicles', vehicle_id, valid_from, valid_to FROM {{ride/dim_vehicles}}
    UNION ALL SELECT 'fact_trips', trip_id, valid_from, valid_to FROM {{ride/fact_trips}}
), judged AS (
    SELECT *, CASE
        WHEN valid_to IS NULL THEN 'no_end'
        WHEN lead(true) OVER chain IS NULL THEN if(valid_to = TIMESTAMP '9999-12-31', 'none', 'never_reopened')
        WHEN valid_to = TIMESTAMP '9999-12-31' THEN 'overlap'
        WHEN valid_to = lead(valid_from) OVER chain THEN 'none'
        WHEN valid_to < lead(valid_from) OVER chain THEN 'gap'
        ELSE 'overlap'
    END AS fault
    FROM versions
    WINDOW chain AS (PARTITION BY table_name, id ORDER BY valid_from NULLS FIRST, valid_to NULLS FIRST)
), names (table_name) AS (
    VALUES ('dim_customers'), ('dim_drivers'), ('dim_locations'), ('dim_payments'), ('dim_vehicles'), ('fact_trips')
)
SELECT
    table_name,
    count(fault) AS versions,
    count(*) FILTER (valid_to = TIMESTAMP '9999-12-31') AS open_versions,
    count(*) FILTER (fault = 'overlap') AS overlapping,
    count(*) FILTER (fault = 'gap') AS gaps,
    count(*) FILTER (fault = 'never_reopened') AS never_reopened,
    count(*) FILTER (fault = 'no_end') AS without_end,
    overlapping + gaps + never_reopened + without_end = 0 AS passed
FROM names LEFT JOIN judged USING (table_name)
GROUP BY table_name
