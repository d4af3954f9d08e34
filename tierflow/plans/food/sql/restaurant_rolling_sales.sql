-- Each restaurant's daily and trailing seven-day sales.
WITH sold AS (
    SELECT restaurant_id, event_time::DATE AS sold_on, total_amount
    FROM {{food/placed_orders}}
    WHERE restaurant_id IS NOT NULL AND event_time IS NOT NULL
),
calendar AS (
    SELECT restaurant_id, unnest(generate_series(min(sold_on), max(sold_on), INTERVAL 1 DAY))::DATE AS order_date
    FROM sold
    GROUP BY restaurant_id
)
SELECT
    calendar.restaurant_id,
    order_date,
    count(*) FILTER (sold_on = order_date) AS orders,
    coalesce(sum(total_amount) FILTER (sold_on = order_date), 0) AS gross_sales,
    count(sold_on) AS orders_7d,
    coalesce(sum(total_amount), 0) AS gross_sales_7d
FROM calendar
LEFT JOIN sold ON calendar.restaurant_id = sold.restaurant_id AND sold_on BETWEEN order_date - 6 AND order_date
GROUP BY ALL
