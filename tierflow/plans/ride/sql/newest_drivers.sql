-- The newest record of each driver_id.
SELECT * FROM {{ride/ranked_drivers}} QUALIFY recency = max(recency) OVER (PARTITION BY id)
