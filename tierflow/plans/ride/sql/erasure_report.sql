-- The rows that each run erases: a row goes when it is stored and its customer has asked, whichever comes later.
WITH records AS (
    SELECT 'customers' AS entity, recency, customer_id, drop_no FROM {{ride/ranked_customers}}
    WHERE coalesce(first_name, last_name, email, phone_number, city, signup_date::VARCHAR) IS NOT NULL
    UNION ALL SELECT 'trips', recency, customer_id, drop_no FROM {{ride/ranked_trips}}
    UNION ALL SELECT 'payments', recency, customer_id, drop_no FROM {{ride/ranked_payments}}
), spans AS (
    SELECT entity, 'bronze' AS layer, recency, drop_no AS written, NULL::INT AS replaced FROM records
    UNION ALL (
        WITH ranked AS (SELECT *, false AS replaces_undated FROM {{ride/ranked_customers}})
        SELECT 'customers', stored.* FROM {{ride/stored_spans}} AS stored JOIN ranked USING (recency)
        WHERE coalesce(first_name || last_name, email, phone_number, city, signup_date::VARCHAR) IS NOT NULL
    ) UNION ALL (
        WITH ranked AS (SELECT *, true AS replaces_undated FROM {{ride/loaded_trips}} WHERE loaded)
        SELECT 'trips', * FROM {{ride/stored_spans}}
    ) UNION ALL (
        WITH ranked AS (SELECT *, false AS replaces_undated FROM {{ride/ranked_payments}})
        SELECT 'payments', * FROM {{ride/stored_spans}}
    )
)
SELECT greatest(written, requested) AS drop_no, customer_id, layer, entity, count(*) AS rows_erased
FROM spans
JOIN records USING (entity, recency)
JOIN (SELECT customer_id, min(drop_no) AS requested FROM ride_erasure_requests GROUP BY ALL) USING (customer_id)
WHERE replaced IS NULL OR requested < replaced
GROUP BY ALL
