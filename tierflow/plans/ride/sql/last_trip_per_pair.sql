-- The newest trip record of each customer and driver pair.
SELECT * EXCLUDE (drop_no, id, recency)
FROM {{ride/ranked_trips}}
QUALIFY recency = max(recency) OVER (PARTITION BY customer_id, driver_id)
