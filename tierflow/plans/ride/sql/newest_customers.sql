-- The newest record of each customer_id.
SELECT * FROM {{ride/ranked_customers}} QUALIFY recency = max(recency) OVER (PARTITION BY id)
