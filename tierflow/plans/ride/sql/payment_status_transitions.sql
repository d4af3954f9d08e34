-- How often and after how long one payment status leads to another.
WITH states AS (
    SELECT id, last_updated_timestamp AS since, payment_status
    FROM {{ride/ranked_payments}}
    WHERE last_updated_timestamp IS NOT NULL
    QUALIFY recency = max(recency) OVER (PARTITION BY id, last_updated_timestamp)
),
spells AS (
    SELECT *
    FROM states
    WHERE payment_status IS NOT NULL
    QUALIFY payment_status IS DISTINCT FROM lag(payment_status) OVER (PARTITION BY id ORDER BY since)
),
steps AS (
    SELECT
        payment_status AS from_status,
        lead(payment_status) OVER by_time AS to_status,
        epoch(lead(since) OVER by_time - since) AS lasted
    FROM spells
    WINDOW by_time AS (PARTITION BY id ORDER BY since)
)
SELECT from_status, to_status, count(*) AS transitions, avg(lasted) AS avg_seconds, max(lasted) AS max_seconds
FROM steps
WHERE to_status IS NOT NULL
GROUP BY ALL
