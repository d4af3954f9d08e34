-- The versions of each restaurant's dishes that a snapshot every fortnight has seen.
WITH lines AS (
    SELECT
        restaurant_id, item.name AS item_name, item.price, order_id, event_time AS last_updated_timestamp,
        len([day FOR day IN ['2025-03-17', '2025-03-31', '2025-04-14'] IF published_at >= day::TIMESTAMP]) AS drop_no
    FROM (SELECT *, unnest(items) AS item FROM {{food/parsed_orders}})
    WHERE restaurant_id IS NOT NULL AND item.name IS NOT NULL
), ranked AS (
    SELECT *, hex(restaurant_id) || '|' || hex(item_name) AS id,
        row_number() OVER (
            ORDER BY last_updated_timestamp NULLS FIRST, drop_no, price NULLS FIRST, order_id NULLS FIRST
        ) AS recency
    FROM lines
)
SELECT
    restaurant_id, item_name, price, order_id, md5(concat_ws('|', id, hex(valid_from::VARCHAR))) AS scd_id,
    valid_from, valid_to
FROM {{ride/snapshotted}}
