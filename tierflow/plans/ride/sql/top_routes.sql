-- The three most travelled destinations from each start.
SELECT
    start_location,
    (row_number() OVER (PARTITION BY start_location ORDER BY count(*) DESC, end_location))::INTEGER AS route_rank,
    end_location,
    count(*) AS trips,
    count(*) / sum(count(*)) OVER (PARTITION BY start_location) AS share,
    median(fare_amount) AS median_fare
FROM {{ride/newest_trips}}
WHERE trip_status = 'Completed' AND start_location IS NOT NULL AND end_location IS NOT NULL
GROUP BY start_location, end_location
QUALIFY route_rank <= 3
