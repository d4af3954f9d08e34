-- Each row that silver or gold ever holds of the relation `ranked`, from the run that writes it until its replacement.
SELECT 'silver' AS layer, recency, run AS written, lead(run) OVER (PARTITION BY id ORDER BY run) AS replaced
FROM (
    FROM {{ride/seen_by_run}}
    QUALIFY run = drop_no AND (replaces_undated OR NOT frozen OR run = min(run) OVER (PARTITION BY id))
)
UNION ALL
SELECT 'gold', recency, run, NULL FROM {{ride/snapshotted}}
