-- One row per courier report.
SELECT
    order_id, delivery_partner_id, delivery_partner_name, status, estimated_delivery_minutes,
    event_time AS status_timestamp, latitude, longitude
FROM {{food/parsed_statuses}}
