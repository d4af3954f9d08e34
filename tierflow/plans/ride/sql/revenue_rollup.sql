-- Completed trips, riders and fares by start city, state, country and in total.
WITH places AS (
    SELECT country, state, city FROM {{ride/newest_locations}} QUALIFY id = min(id) OVER (PARTITION BY city)
)
SELECT
    ['city', 'state', 'country', 'total'][1 + bit_count(grouping(country, state, city))] AS level,
    country, state, city,
    count(*) AS trips,
    count(DISTINCT customer_id) AS riders,
    coalesce(sum(fare_amount), 0) AS revenue
FROM {{ride/newest_trips}} LEFT JOIN places ON city = start_location
WHERE trip_status = 'Completed'
GROUP BY ROLLUP (country, state, city)
