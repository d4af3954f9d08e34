-- The stretches of more than an hour without a message of a topic, up to the last message of any topic.
WITH messages AS {{quality/all_messages}}, names (table_name) AS (
    VALUES ('order_messages'), ('status_messages'), ('restaurant_messages'), ('action_messages')
)
SELECT
    table_name,
    published_at AS silent_from,
    coalesce(lead(published_at) OVER onward, max(published_at) OVER ()) AS silent_until,
    lead(published_at) OVER onward IS NULL AS is_open,
    (epoch_us(silent_until) - epoch_us(silent_from)) / 6e7 AS silent_minutes
FROM names LEFT JOIN messages USING (table_name)
WINDOW onward AS (PARTITION BY table_name ORDER BY published_at)
QUALIFY silent_minutes > 60 OR silent_from IS NULL
