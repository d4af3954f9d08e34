-- How far the couriers' estimates are off, per status.
WITH reports AS (
    SELECT DISTINCT order_id, status, event_time, estimated_delivery_minutes FROM {{food/parsed_statuses}}
),
errors AS (
    SELECT status, (epoch_us(delivered_at) - epoch_us(event_time)) / 6e7 - estimated_delivery_minutes AS off_by
    FROM reports JOIN {{food/delivery_times}} USING (order_id)
    WHERE status IS NOT NULL AND event_time < delivered_at AND estimated_delivery_minutes >= 0
)
SELECT
    status, count(*) AS reports, avg(off_by) AS mean_error, avg(abs(off_by)) AS mean_abs_error,
    avg((off_by > 0)::INTEGER) AS late_share
FROM errors
GROUP BY status
