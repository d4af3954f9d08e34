-- Shifts, built by merging trips into busy spells and those into runs with breaks of up to an hour.
WITH marked AS (
    SELECT *, max(trip_end_time) OVER (
        PARTITION BY driver_id ORDER BY trip_start_time, trip_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS free_from
    FROM {{ride/timed_trips}}
),
numbered AS (
    SELECT
        *,
        count(*) FILTER (trip_start_time > free_from) OVER by_start AS spell,
        count(*) FILTER (trip_start_time > free_from + INTERVAL 60 MINUTES) OVER by_start AS shift
    FROM marked
    WINDOW by_start AS (PARTITION BY driver_id ORDER BY trip_start_time, trip_id)
),
spells AS (
    SELECT
        driver_id, shift, min(trip_start_time) AS starts, max(trip_end_time) AS ends,
        count(*) AS rides, sum(fare_amount) AS fares
    FROM numbered
    GROUP BY driver_id, shift, spell
)
SELECT
    driver_id,
    min(starts) AS shift_start,
    max(ends) AS shift_end,
    sum(rides)::BIGINT AS trips,
    sum(epoch(ends - starts)) AS busy_seconds,
    coalesce(sum(fares), 0) AS revenue
FROM spells
GROUP BY driver_id, shift
