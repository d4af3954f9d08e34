-- Dishes that share at least two orders.
WITH held AS (
    SELECT order_id, dish, count(*) OVER (PARTITION BY dish) AS holders, count(DISTINCT order_id) OVER () AS total
    FROM (SELECT DISTINCT order_id, unnest(items).name AS dish FROM {{food/placed_orders}})
    WHERE dish IS NOT NULL
)
SELECT
    a.dish AS dish_a,
    b.dish AS dish_b,
    count(*) AS baskets,
    baskets / a.total AS support,
    baskets / a.holders AS confidence,
    confidence * a.total / b.holders AS lift
FROM held AS a JOIN held AS b USING (order_id)
WHERE a.dish < b.dish
GROUP BY a.dish, b.dish, a.total, a.holders, b.holders
HAVING count(*) >= 2
