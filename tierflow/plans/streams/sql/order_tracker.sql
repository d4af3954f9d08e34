-- The current status and last known position of every order.
WITH reports AS (
    SELECT *, row_number() OVER (ORDER BY event_time, stage_no, message_id) AS recency
    FROM {{food/parsed_statuses}} JOIN {{food/stages}} USING (status)
    WHERE order_id IS NOT NULL AND event_time IS NOT NULL
)
SELECT
    order_id,
    last(status ORDER BY recency) AS status,
    max(event_time) AS status_timestamp,
    last(delivery_partner_id ORDER BY recency) AS delivery_partner_id,
    last(latitude ORDER BY recency) FILTER (latitude + longitude IS NOT NULL) AS latitude,
    last(longitude ORDER BY recency) FILTER (latitude + longitude IS NOT NULL) AS longitude,
    min(event_time) AS first_seen,
    max(stage_no) AS furthest_stage
FROM reports
GROUP BY order_id
