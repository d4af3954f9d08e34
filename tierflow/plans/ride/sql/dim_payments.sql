-- The history of payments after the last drop, without the time of loading.
WITH ranked AS {{ride/ranked_payments}}
SELECT
    payment_id, trip_id, customer_id, payment_method, payment_status, amount, transaction_time,
    last_updated_timestamp,
    {{ride/online_payment_status}} AS online_payment_status,
    scd_id, valid_from, valid_to
FROM {{ride/snapshotted}}
