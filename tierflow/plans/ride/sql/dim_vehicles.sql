-- The history of vehicles after the last drop, without the time of loading.
WITH ranked AS {{ride/ranked_vehicles}}
SELECT
    vehicle_id, license_plate, model, make, year, vehicle_type, last_updated_timestamp,
    scd_id, valid_from, valid_to
FROM {{ride/snapshotted}}
