-- Each payment's newest record, classified.
SELECT * EXCLUDE (id, recency), {{ride/online_payment_status}} AS online_payment_status
FROM {{ride/newest_payments}}
