-- Each delivery city and zip of each customer.
SELECT DISTINCT
    customer_id, delivery_city, delivery_zip
FROM {{food/parsed_orders}}
