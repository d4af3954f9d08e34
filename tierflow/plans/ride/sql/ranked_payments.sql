-- Every record of payments with its id and a number that is higher for newer records.
SELECT
    *,
    payment_id AS id,
    row_number() OVER (ORDER BY
        last_updated_timestamp NULLS FIRST,
        drop_no NULLS FIRST,
        payment_id NULLS FIRST,
        trip_id NULLS FIRST,
        customer_id NULLS FIRST,
        payment_method NULLS FIRST,
        payment_status NULLS FIRST,
        amount NULLS FIRST,
        transaction_time NULLS FIRST
    ) AS recency
FROM ride_payments
