-- Each load of trips with the high-water mark that it starts from.
SELECT
    drop_no AS load_no,
    drop_no = min(drop_no) OVER () AS is_first,
    max(max(last_updated_timestamp)) OVER (ORDER BY drop_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark
FROM ride_trips
GROUP BY drop_no
