-- One version of each driver per known time of change.
WITH states AS (
    SELECT *
    FROM {{ride/ranked_drivers}}
    WHERE last_updated_timestamp IS NOT NULL
    QUALIFY recency = max(recency) OVER (PARTITION BY id, last_updated_timestamp)
)
SELECT
    driver_id,
    (row_number() OVER by_time)::INTEGER AS version_no,
    vehicle_id, driver_rating, city,
    last_updated_timestamp AS valid_from,
    lead(last_updated_timestamp, 1, TIMESTAMP '9999-12-31') OVER by_time AS valid_to,
    lead(id) OVER by_time IS NULL AS is_current
FROM states
WINDOW by_time AS (PARTITION BY id ORDER BY last_updated_timestamp)
