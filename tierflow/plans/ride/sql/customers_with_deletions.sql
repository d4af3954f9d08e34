-- The versions of each customer if a deletion closes the open one and keeps earlier records out.
WITH ranked AS {{ride/ranked_customers}}, runs AS (
    SELECT drop_no AS run FROM ranked UNION SELECT drop_no FROM ride_erasure_requests
), seen AS (
    SELECT *,
        (
            SELECT max(requested_at) FROM ride_erasure_requests AS request
            WHERE request.customer_id = id AND request.drop_no <= run
        ) AS deleted_at
    FROM (FROM ranked JOIN runs ON drop_no <= run QUALIFY recency = max(recency) OVER (PARTITION BY id, run))
), changes AS (
    FROM (SELECT *, (deleted_at IS NULL OR last_updated_timestamp > deleted_at) IS TRUE AS alive FROM seen)
    WINDOW by_run AS (PARTITION BY id ORDER BY run)
    QUALIFY alive IS DISTINCT FROM lag(alive) OVER by_run
        OR alive AND last_updated_timestamp IS DISTINCT FROM lag(last_updated_timestamp) OVER by_run
)
SELECT
    customer_id, email, city, last_updated_timestamp AS valid_from,
    lead(if(alive, last_updated_timestamp, deleted_at), 1, TIMESTAMP '9999-12-31') OVER by_run AS valid_to,
    lead(if(alive, 'update', 'delete')) OVER by_run AS closed_by
FROM changes
WINDOW by_run AS (PARTITION BY id ORDER BY run)
QUALIFY alive
