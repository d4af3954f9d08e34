-- Sales over every combination of city, cuisine and payment method.
SELECT
    grouping(city, cuisine_type, payment_method)::INTEGER AS omitted, city, cuisine_type, payment_method,
    count(*) AS orders, count(DISTINCT customer_id) AS customers,
    coalesce(sum(total_amount), 0) AS gross_sales, avg(total_amount) AS avg_order_value
FROM {{food/placed_orders}}
GROUP BY CUBE (city, cuisine_type, payment_method)
HAVING count(*) > 0
