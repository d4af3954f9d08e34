-- The ids that trips named in a drop before the id's own first record.
WITH named AS (
    SELECT 'customers' AS dimension, customer_id AS id, drop_no FROM ride_trips
    UNION ALL SELECT 'drivers', driver_id, drop_no FROM ride_trips
    UNION ALL SELECT 'vehicles', vehicle_id, drop_no FROM ride_trips
),
delivered AS (
    SELECT 'customers' AS dimension, customer_id AS id, min(drop_no) AS delivered_in FROM ride_customers GROUP BY ALL
    UNION ALL SELECT 'drivers', driver_id, min(drop_no) FROM ride_drivers GROUP BY ALL
    UNION ALL SELECT 'vehicles', vehicle_id, min(drop_no) FROM ride_vehicles GROUP BY ALL
)
SELECT dimension, id, min(drop_no) AS needed_in, delivered_in, count(*) AS early_records
FROM named LEFT JOIN delivered USING (dimension, id)
WHERE id IS NOT NULL AND (delivered_in IS NULL OR drop_no < delivered_in)
GROUP BY dimension, id, delivered_in
