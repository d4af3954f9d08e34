-- Event values outside the declared code lists.
WITH actions AS {{food/parsed_actions}}
SELECT field_name, bad_value, count(*) AS messages, min(published_at) AS first_published
FROM (
    SELECT 'payment_method', payment_method, published_at FROM {{food/parsed_orders}}
    WHERE payment_method NOT IN ('CREDIT_CARD', 'DEBIT_CARD', 'UPI', 'WALLET', 'COD')
    UNION ALL
    SELECT 'status', status, published_at FROM {{food/parsed_statuses}}
    WHERE status NOT IN (SELECT status FROM {{food/stages}})
    UNION ALL
    SELECT 'update_type', update_type, published_at FROM {{food/parsed_updates}}
    WHERE update_type NOT IN ('MENU_UPDATE', 'AVAILABILITY_CHANGE', 'TIMING_CHANGE')
    UNION ALL
    SELECT 'action_type', action_type, published_at FROM actions
    WHERE action_type NOT IN ('RATING', 'REVIEW', 'COMPLAINT', 'CANCELLATION')
    UNION ALL
    SELECT 'complaint_category', complaint_category, published_at FROM actions
    WHERE complaint_category NOT IN ('LATE_DELIVERY', 'WRONG_ORDER', 'COLD_FOOD')
    UNION ALL
    SELECT 'cancellation_reason', cancellation_reason, published_at FROM actions
    WHERE cancellation_reason NOT IN ('LONG_WAIT', 'CHANGED_MIND', 'PAYMENT_ISSUE')
) AS offending (field_name, bad_value, published_at)
GROUP BY ALL
