-- The newest record of each location_id.
SELECT * FROM {{ride/ranked_locations}} QUALIFY recency = max(recency) OVER (PARTITION BY id)
