-- Each trip's fare against its successful payments.
SELECT
    trip_id,
    fare_amount,
    count(payment_id) AS payments,
    coalesce(sum(amount) FILTER (payment_status = 'Success'), 0) AS paid,
    CASE
        WHEN count(trips.id) = 0 THEN 'no_trip'
        WHEN fare_amount IS NULL THEN 'no_fare'
        WHEN abs(paid - fare_amount) <= 0.005 THEN 'settled'
        WHEN paid > fare_amount THEN 'overpaid'
        WHEN count(*) FILTER (payment_status = 'Success') = 0 THEN 'unpaid'
        ELSE 'underpaid'
    END AS outcome
FROM {{ride/newest_trips}} AS trips FULL JOIN {{ride/newest_payments}} USING (trip_id)
WHERE trip_id IS NOT NULL
GROUP BY trip_id, fare_amount
