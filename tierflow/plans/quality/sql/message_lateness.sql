-- How late and how far out of order each topic's events arrive.
WITH timed (table_name, published_at, event_time) AS (
    SELECT 'order_messages', published_at, event_time FROM {{food/parsed_orders}}
    UNION ALL SELECT 'status_messages', published_at, event_time FROM {{food/parsed_statuses}}
    UNION ALL SELECT 'restaurant_messages', published_at, event_time FROM {{food/parsed_updates}}
    UNION ALL SELECT 'action_messages', published_at, event_time FROM {{food/parsed_actions}}
),
measured AS (
    SELECT
        table_name,
        (epoch_us(published_at) - epoch_us(event_time)) / 1e6 AS delay,
        event_time < max(event_time) OVER (
            PARTITION BY table_name ORDER BY published_at
            RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING
        ) AS was_overtaken
    FROM timed
)
SELECT
    table_name,
    CASE
        WHEN delay >= 86400 THEN 'longer'
        WHEN delay >= 3600 THEN 'day'
        WHEN delay >= 60 THEN 'hour'
        WHEN delay >= 0 THEN 'minute'
        WHEN delay < 0 THEN 'early'
        ELSE 'unknown'
    END AS band,
    count(*) AS messages,
    count(*) FILTER (was_overtaken) AS overtaken,
    max(delay) AS max_lag_seconds
FROM measured
GROUP BY ALL
