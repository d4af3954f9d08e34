-- Complaints per category in windows of 24 hours that start every 6 hours.
WITH complaints AS (
    SELECT DISTINCT order_id, event_time, complaint_category
    FROM {{food/parsed_actions}}
    WHERE action_type = 'COMPLAINT' AND event_time IS NOT NULL
)
SELECT window_start, window_start + INTERVAL 24 HOURS AS window_end, complaint_category, count(*) AS complaints
FROM (
    SELECT *, time_bucket(INTERVAL 6 HOURS, event_time) - to_hours(unnest([0, 6, 12, 18])) AS window_start
    FROM complaints
)
GROUP BY ALL
