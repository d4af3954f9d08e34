-- Every record of customers with its id and a number that is higher for newer records.
SELECT
    *,
    customer_id AS id,
    row_number() OVER (ORDER BY
        last_updated_timestamp NULLS FIRST,
        drop_no NULLS FIRST,
        customer_id NULLS FIRST,
        first_name NULLS FIRST,
        last_name NULLS FIRST,
        email NULLS FIRST,
        phone_number NULLS FIRST,
        city NULLS FIRST,
        signup_date NULLS FIRST
    ) AS recency
FROM ride_customers
