-- Every courier report.
SELECT
    order_id, delivery_partner_id, delivery_partner_name, status, event_time AS status_timestamp, latitude,
    longitude, estimated_delivery_minutes
FROM {{food/parsed_statuses}}
