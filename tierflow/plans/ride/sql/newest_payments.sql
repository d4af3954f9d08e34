-- The newest record of each payment_id.
SELECT * FROM {{ride/ranked_payments}} QUALIFY recency = max(recency) OVER (PARTITION BY id)
