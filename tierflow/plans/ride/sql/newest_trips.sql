-- The newest record of each trip_id.
SELECT * FROM {{ride/ranked_trips}} QUALIFY recency = max(recency) OVER (PARTITION BY id)
