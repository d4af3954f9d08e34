-- The history of customers after the last drop, without the time of loading.
WITH ranked AS {{ride/ranked_customers}}
SELECT
    customer_id, email, city, signup_date, last_updated_timestamp,
    first_name || ' ' || last_name AS full_name,
    regexp_replace(phone_number, '[^0-9]', '', 'g') AS cleaned_phone_number,
    scd_id, valid_from, valid_to
FROM {{ride/snapshotted}}
