-- The versions that a snapshot of the relation `ranked` after each drop opens.
SELECT
    *,
    md5(concat_ws('|', hex(id::VARCHAR), hex(last_updated_timestamp::VARCHAR))) AS scd_id,
    last_updated_timestamp AS valid_from,
    lead(last_updated_timestamp, 1, TIMESTAMP '9999-12-31') OVER (PARTITION BY id ORDER BY run) AS valid_to
FROM (
    SELECT *
    FROM {{ride/seen_by_run}}
    WINDOW runs AS (PARTITION BY id ORDER BY run)
    QUALIFY row_number() OVER runs = 1
        OR NOT frozen AND last_updated_timestamp > lag(last_updated_timestamp) OVER runs
)
