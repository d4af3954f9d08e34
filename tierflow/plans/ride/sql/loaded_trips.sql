-- Every trip record, and whether the load of its drop admits it.
SELECT trips.*, (is_first OR last_updated_timestamp > coalesce(mark, TIMESTAMP '1900-01-01')) IS TRUE AS loaded
FROM {{ride/ranked_trips}} AS trips
JOIN {{ride/trip_runs}} ON drop_no = load_no
