-- Trips that the incremental load leaves out or out of date.
SELECT
    trip_id,
    if(bool_or(loaded), 'stale', 'missing') AS reason,
    max(last_updated_timestamp) FILTER (loaded) AS loaded_timestamp,
    max(last_updated_timestamp) AS newest_timestamp
FROM {{ride/loaded_trips}}
GROUP BY trip_id
HAVING reason = 'missing' OR newest_timestamp > coalesce(loaded_timestamp, '-infinity')
