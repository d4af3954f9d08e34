-- Sales, complaints, cancellations and ratings per restaurant.
WITH actions AS {{food/parsed_actions}},
kinds AS (SELECT order_id, list(action_type) AS done FROM actions GROUP BY order_id),
ratings AS (
    SELECT order_id, food_rating
    FROM actions
    WHERE action_type IN ('RATING', 'REVIEW') AND food_rating BETWEEN 1 AND 5
    QUALIFY 1 = row_number() OVER (PARTITION BY order_id ORDER BY event_time DESC NULLS LAST, message_id DESC)
)
SELECT
    restaurant_id,
    count(*) AS orders,
    count(DISTINCT customer_id) AS customers,
    count(*) FILTER (list_contains(done, 'COMPLAINT')) AS complained,
    count(*) FILTER (list_contains(done, 'CANCELLATION')) AS cancelled,
    coalesce(sum(if(list_contains(done, 'CANCELLATION'), NULL, total_amount)), 0) AS net_sales,
    count(food_rating) AS rated,
    avg(food_rating) AS avg_food_rating
FROM {{food/placed_orders}} LEFT JOIN kinds USING (order_id) LEFT JOIN ratings USING (order_id)
WHERE restaurant_id IS NOT NULL
GROUP BY restaurant_id
