-- The fleet by vehicle type on nine Mondays.
WITH mondays AS (
    SELECT unnest(generate_series(TIMESTAMP '2025-03-03', TIMESTAMP '2025-04-28', INTERVAL 7 DAYS)) AS as_of
),
people AS (
    SELECT as_of, vehicle_id, driver_rating
    FROM {{ride/ranked_drivers}} JOIN mondays ON last_updated_timestamp <= as_of
    QUALIFY recency = max(recency) OVER (PARTITION BY id, as_of)
),
cars AS (
    SELECT as_of, vehicle_id, vehicle_type
    FROM {{ride/ranked_vehicles}} JOIN mondays ON last_updated_timestamp <= as_of
    QUALIFY recency = max(recency) OVER (PARTITION BY id, as_of)
)
SELECT
    as_of, vehicle_type,
    count(*) AS drivers, count(DISTINCT vehicle_id) AS vehicles, avg(driver_rating) AS avg_rating
FROM people LEFT JOIN cars USING (as_of, vehicle_id)
GROUP BY ALL
