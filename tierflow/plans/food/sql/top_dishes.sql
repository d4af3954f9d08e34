-- The five best-selling dishes of each city and week.
SELECT
    city,
    date_trunc('week', event_time)::DATE AS week_start,
    (row_number() OVER (PARTITION BY city, week_start ORDER BY sum(quantity) DESC, name))::INTEGER AS dish_rank,
    name AS item_name,
    sum(quantity)::BIGINT AS units,
    count(DISTINCT order_id) AS orders,
    coalesce(sum(total), 0) AS item_sales
FROM (SELECT order_id, city, event_time, unnest(items, recursive := true) FROM {{food/placed_orders}})
WHERE city IS NOT NULL AND event_time IS NOT NULL AND name IS NOT NULL AND quantity > 0
GROUP BY city, week_start, name
QUALIFY dish_rank <= 5
