-- The delivery stages in the order in which they happen.
SELECT * FROM (VALUES
    (1, 'PLACED'),
    (2, 'CONFIRMED'),
    (3, 'PREPARING'),
    (4, 'READY_FOR_PICKUP'),
    (5, 'PICKED_UP'),
    (6, 'OUT_FOR_DELIVERY'),
    (7, 'DELIVERED')
) AS stages (stage_no, status)
