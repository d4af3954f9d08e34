-- The silver table of trips if each load looks three days behind the high-water mark.
SELECT trips.* EXCLUDE (drop_no, id, recency)
FROM {{ride/ranked_trips}} AS trips
JOIN {{ride/trip_runs}} ON drop_no <= load_no
WHERE is_first OR last_updated_timestamp > coalesce(mark - INTERVAL 72 HOURS, TIMESTAMP '1900-01-01')
QUALIFY row_number() OVER (PARTITION BY id ORDER BY load_no DESC, recency DESC) = 1
