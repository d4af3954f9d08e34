-- The silver table of locations after the last drop, without the time of loading.
WITH ranked AS {{ride/ranked_locations}}
SELECT
    location_id, city, state, country, latitude, longitude, last_updated_timestamp
FROM {{ride/upserted}}
