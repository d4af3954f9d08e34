-- Each customer's scores for recency, frequency and spend.
WITH customers AS (
    SELECT
        customer_id,
        (max(max(event_time)::DATE) OVER () - max(event_time)::DATE)::INTEGER AS recency_days,
        count(*) AS orders,
        coalesce(sum(total_amount::VARCHAR::DECIMAL(18, 2)), 0)::DECIMAL(18, 2) AS spend
    FROM {{food/placed_orders}}
    WHERE customer_id IS NOT NULL AND event_time IS NOT NULL
    GROUP BY customer_id
)
SELECT
    *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER ())::INTEGER AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER ())::INTEGER AS spend_score
FROM customers
