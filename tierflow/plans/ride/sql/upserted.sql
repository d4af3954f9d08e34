-- The records of the relation `ranked` that an upsert per drop leaves. One stored without a time stays.
SELECT *
FROM {{ride/seen_by_run}}
QUALIFY run = if(frozen, min(run) OVER (PARTITION BY id), max(run) OVER (PARTITION BY id))
