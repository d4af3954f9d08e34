-- Per topic and day, the events that were published more than once.
SELECT
    table_name,
    first_sent::DATE AS publish_date,
    count(*) AS events,
    count(*) FILTER (copies > 1) AS retried_events,
    sum(copies - 1)::BIGINT AS retries,
    max(epoch_us(last_sent) - epoch_us(first_sent)) / 1e6 AS max_delay_seconds
FROM (
    SELECT table_name, count(*) AS copies, min(published_at) AS first_sent, max(published_at) AS last_sent
    FROM {{quality/all_messages}}
    WHERE json_type(doc) = 'OBJECT'
    GROUP BY table_name, value
)
GROUP BY ALL
