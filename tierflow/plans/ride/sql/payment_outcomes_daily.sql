-- Each day's payments by outcome.
SELECT
    transaction_time::DATE AS payment_date,
    {{ride/online_payment_status}} AS online_payment_status,
    count(*) AS payments,
    coalesce(sum(amount), 0) AS amount,
    count(*) / sum(count(*)) OVER (PARTITION BY payment_date) AS share
FROM {{ride/newest_payments}}
GROUP BY payment_date, online_payment_status
