-- What an upsert does with the ids of each drop, replayed step by step.
WITH RECURSIVE records (entity, id, drop_no, updated_at) AS (
    SELECT 'customers', customer_id, drop_no, last_updated_timestamp FROM ride_customers
    UNION ALL SELECT 'drivers', driver_id, drop_no, last_updated_timestamp FROM ride_drivers
    UNION ALL SELECT 'locations', location_id, drop_no, last_updated_timestamp FROM ride_locations
    UNION ALL SELECT 'payments', payment_id, drop_no, last_updated_timestamp FROM ride_payments
    UNION ALL SELECT 'vehicles', vehicle_id, drop_no, last_updated_timestamp FROM ride_vehicles
),
offered AS (
    SELECT
        entity, id, drop_no, count(*) AS copies, max(updated_at) AS incoming,
        row_number() OVER (PARTITION BY entity, id ORDER BY drop_no) AS step
    FROM records
    GROUP BY entity, id, drop_no
),
replayed AS (
    SELECT *, incoming AS held, 'inserted' AS outcome FROM offered WHERE step = 1
    UNION ALL
    SELECT
        offered.*,
        if(offered.incoming >= held, offered.incoming, held),
        if(offered.incoming > held, 'updated', if(offered.incoming = held, 'rewritten', 'rejected'))
    FROM replayed JOIN offered USING (entity, id)
    WHERE offered.step = replayed.step + 1
)
SELECT
    entity,
    drop_no,
    sum(copies)::BIGINT AS rows_in,
    count(*) FILTER (outcome = 'inserted') AS inserted,
    count(*) FILTER (outcome = 'updated') AS updated,
    count(*) FILTER (outcome = 'rewritten') AS rewritten,
    count(*) FILTER (outcome = 'rejected') AS rejected,
    (sum(inserted) OVER (PARTITION BY entity ORDER BY drop_no))::BIGINT AS rows_after
FROM replayed
GROUP BY entity, drop_no
