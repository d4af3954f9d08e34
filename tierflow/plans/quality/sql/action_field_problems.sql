-- Fields that do not suit the type of their action.
WITH actions AS (
    SELECT *, action_type IN ('RATING', 'REVIEW') AS rates
    FROM {{food/parsed_actions}}
    WHERE action_type IN ('RATING', 'REVIEW', 'COMPLAINT', 'CANCELLATION')
),
fields (message_id, action_type, field_name, needed, absent, stars) AS (
    SELECT message_id, action_type, 'food_rating', rates, food_rating IS NULL, food_rating FROM actions
    UNION ALL
    SELECT message_id, action_type, 'delivery_rating', rates, delivery_rating IS NULL, delivery_rating FROM actions
    UNION ALL
    SELECT message_id, action_type, 'complaint_category', action_type = 'COMPLAINT', complaint_category IS NULL, NULL
    FROM actions
    UNION ALL
    SELECT message_id, action_type, 'cancellation_reason', action_type = 'CANCELLATION',
        cancellation_reason IS NULL, NULL
    FROM actions
)
SELECT message_id, action_type, field_name, if(absent, 'missing', if(needed, 'out_of_range', 'unexpected')) AS problem
FROM fields
WHERE needed = absent OR stars NOT BETWEEN 1 AND 5
