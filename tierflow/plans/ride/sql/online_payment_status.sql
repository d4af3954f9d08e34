-- The label of a payment, from the columns of the enclosing query.
CASE
    WHEN payment_method IS DISTINCT FROM 'Card' THEN 'offline'
    WHEN payment_status = 'Success' THEN 'online-sucess'
    WHEN payment_status = 'Failed' THEN 'online-failed'
    WHEN payment_status = 'Pending' THEN 'online-pending'
    ELSE 'offline'
END
