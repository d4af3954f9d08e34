-- Completed trips with a driver and a positive duration.
SELECT *
FROM {{ride/newest_trips}}
WHERE trip_status = 'Completed' AND driver_id IS NOT NULL AND trip_end_time > trip_start_time
