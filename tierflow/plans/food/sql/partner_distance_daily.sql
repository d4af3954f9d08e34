-- The distance that each partner covers per day.
WITH points AS (
    SELECT DISTINCT delivery_partner_id, order_id, event_time, latitude, longitude
    FROM {{food/parsed_statuses}}
    WHERE delivery_partner_id IS NOT NULL AND order_id IS NOT NULL AND event_time IS NOT NULL
        AND abs(latitude) <= 90 AND abs(longitude) <= 180
),
steps AS (
    SELECT *, lag(latitude) OVER trail AS from_latitude, lag(longitude) OVER trail AS from_longitude
    FROM points
    WINDOW trail AS (PARTITION BY delivery_partner_id, order_id ORDER BY event_time, latitude, longitude)
)
SELECT
    delivery_partner_id,
    event_time::DATE AS report_date,
    count(*) AS points,
    count(DISTINCT order_id) AS orders,
    coalesce(sum(2 * 6371 * asin(sqrt(
        sin(radians(latitude - from_latitude) / 2) ** 2
        + cos(radians(latitude)) * cos(radians(from_latitude)) * sin(radians(longitude - from_longitude) / 2) ** 2
    ))), 0) AS distance_km
FROM steps
GROUP BY ALL
