-- Each attribute that differs from the customer's previous version.
WITH states AS (
    SELECT
        customer_id, last_updated_timestamp AS changed_at, email, city,
        first_name || ' ' || last_name AS full_name,
        regexp_replace(phone_number, '[^0-9]', '', 'g') AS cleaned_phone_number
    FROM {{ride/ranked_customers}}
    WHERE last_updated_timestamp IS NOT NULL
    QUALIFY recency = max(recency) OVER (PARTITION BY id, last_updated_timestamp)
)
SELECT customer_id, changed_at, attribute, lag(new_value) OVER by_time AS old_value, new_value
FROM states UNPIVOT INCLUDE NULLS (new_value FOR attribute IN (email, city, full_name, cleaned_phone_number))
WINDOW by_time AS (PARTITION BY customer_id, attribute ORDER BY changed_at)
QUALIFY row_number() OVER by_time > 1 AND old_value IS DISTINCT FROM new_value
