-- The riders of each first-ride week who ride in each later week.
WITH rides AS (
    SELECT
        customer_id,
        date_trunc('week', trip_start_time)::DATE AS ride_week,
        min(ride_week) OVER (PARTITION BY customer_id) AS cohort_week
    FROM {{ride/newest_trips}}
    WHERE trip_status = 'Completed' AND customer_id IS NOT NULL AND trip_start_time IS NOT NULL
),
cohorts AS (SELECT cohort_week, count(DISTINCT customer_id) AS members FROM rides GROUP BY ALL)
SELECT
    cohort_week,
    ((ride_week - cohort_week) // 7)::INTEGER AS week_no,
    count(DISTINCT customer_id) AS riders,
    count(*) AS trips,
    count(DISTINCT customer_id) / any_value(members) AS retention
FROM rides JOIN cohorts USING (cohort_week)
GROUP BY ALL
