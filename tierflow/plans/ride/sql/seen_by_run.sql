-- What each run sees of the relation `ranked`: the newest record of each id delivered so far.
SELECT *, first_value(last_updated_timestamp) OVER (PARTITION BY id ORDER BY run) IS NULL AS frozen
FROM (
    SELECT ranked.*, run
    FROM ranked JOIN (SELECT DISTINCT drop_no AS run FROM ranked) ON drop_no <= run
    QUALIFY recency = max(recency) OVER (PARTITION BY id, run)
)
