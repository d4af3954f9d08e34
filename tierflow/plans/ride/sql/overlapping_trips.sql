-- Pairs of trips of one driver that overlap in time.
WITH trips AS {{ride/timed_trips}}
SELECT
    driver_id,
    a.trip_id,
    b.trip_id AS other_trip_id,
    epoch(least(a.trip_end_time, b.trip_end_time) - greatest(a.trip_start_time, b.trip_start_time)) AS overlap_seconds
FROM trips AS a JOIN trips AS b USING (driver_id)
WHERE a.trip_id < b.trip_id AND a.trip_start_time < b.trip_end_time AND b.trip_start_time < a.trip_end_time
