-- Each partner's runs of reports that are at most half an hour apart.
WITH gaps AS (
    SELECT
        delivery_partner_id,
        event_time,
        event_time > lag(event_time) OVER (PARTITION BY delivery_partner_id ORDER BY event_time)
            + INTERVAL 30 MINUTES AS after_silence
    FROM {{food/parsed_statuses}}
    WHERE delivery_partner_id IS NOT NULL AND event_time IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (after_silence) OVER (PARTITION BY delivery_partner_id ORDER BY event_time) AS session_no
    FROM gaps
)
SELECT delivery_partner_id, min(event_time) AS session_start, max(event_time) AS last_seen, count(*) AS messages
FROM numbered
GROUP BY delivery_partner_id, session_no
