-- The latest payment per trip and method. A key with a null keeps a row from every drop.
WITH offered AS (
    SELECT *
    FROM {{ride/ranked_payments}}
    QUALIFY recency = max(recency) OVER (PARTITION BY trip_id, payment_method, drop_no)
)
SELECT * EXCLUDE (id, recency)
FROM offered
WINDOW pair AS (PARTITION BY trip_id, payment_method)
QUALIFY CASE
    WHEN trip_id IS NULL OR payment_method IS NULL THEN true
    WHEN first_value(last_updated_timestamp) OVER (pair ORDER BY drop_no) IS NULL THEN drop_no = min(drop_no) OVER pair
    ELSE recency = max(recency) OVER pair
END
