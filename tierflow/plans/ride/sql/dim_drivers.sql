-- The history of drivers after the last drop, without the time of loading.
WITH ranked AS {{ride/ranked_drivers}}
SELECT
    driver_id, vehicle_id, driver_rating, city, last_updated_timestamp,
    first_name || ' ' || last_name AS full_name,
    regexp_replace(phone_number, '[^0-9]', '', 'g') AS cleaned_phone_number,
    scd_id, valid_from, valid_to
FROM {{ride/snapshotted}}
