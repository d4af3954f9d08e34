-- Every driver's trips, earnings and rank in their city.
SELECT
    driver_id, city, driver_rating,
    count(trip_id) AS trips,
    count(*) FILTER (trip_status = 'Completed') AS completed,
    count(*) FILTER (trip_status = 'Cancelled') AS cancelled,
    coalesce(sum(fare_amount) FILTER (trip_status = 'Completed'), 0) AS revenue,
    count(DISTINCT trip_start_time::DATE) FILTER (trip_status = 'Completed') AS active_days,
    cancelled / nullif(trips, 0) AS cancel_rate,
    (rank() OVER (PARTITION BY city ORDER BY completed DESC))::INTEGER AS city_rank
FROM {{ride/newest_drivers}} LEFT JOIN {{ride/newest_trips}} USING (driver_id)
GROUP BY driver_id, city, driver_rating
