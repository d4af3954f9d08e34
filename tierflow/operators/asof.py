"""As-of (point-in-time) joins against versioned records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tierflow.frames import union_by_name
from tierflow.functions.sql import identifier_list
from tierflow.operators.dedup import earliest_per_key, latest_per_key
from tierflow.operators.running import RunningAggregate, with_running_aggregates
from tierflow.operators.skew import (
    SALT,
    HotKeyPredicate,
    get_salt_bucket_count,
    with_salts,
)

# Up to this many replicated version rows in total, salting hot keys is cheaper than range partitioning them.
MAX_COPIED_VERSIONS = 5_000_000


def asof_join(
    rows: DataFrame,
    versions: DataFrame,
    key: str,
    time_col: str,
    version_time_col: str,
    hot: HotKeyPredicate,
    forward: bool = False,
    tasks: int | None = None,
) -> DataFrame:
    """Add a `nearest` struct with the key's latest version at or before each row's `time_col`, or null if none.

    Timestamp ties are broken by the greatest values of the remaining columns, from left to right. With `forward`,
    the earliest version at or after `time_col` is used instead, with ties broken by the smallest values.
    Both sides are sorted together in one shuffle and the versions are forward- or back-filled, which avoids
    joining each row to every version of its key. `tasks` sets the sort's parallelism and defaults to the session's.
    """
    versions = versions.where(f"{key} IS NOT NULL AND {version_time_col} IS NOT NULL")
    if hot is not None:
        if (
            versions.where(hot).count() * get_salt_bucket_count(rows.sparkSession)
            <= MAX_COPIED_VERSIONS
        ):
            rows, versions = with_salts(rows, versions, hot)
            return _fill_nearest_version(
                rows,
                versions,
                [key, SALT],
                time_col,
                version_time_col,
                None,
                forward,
                tasks,
            ).drop(SALT)
        # Range partitioning cannot split versions with the same key and timestamp, so deduplicate them first.
        versions = (earliest_per_key if forward else latest_per_key)(
            versions, [key, version_time_col], []
        )
    return _fill_nearest_version(
        rows, versions, [key], time_col, version_time_col, hot, forward, tasks
    )


def _fill_nearest_version(
    rows: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    time_col: str,
    version_time_col: str,
    hot: HotKeyPredicate,
    forward: bool,
    tasks: int | None,
) -> DataFrame:
    fields = identifier_list(
        [
            version_time_col,
            *(
                name
                for name in versions.columns
                if name not in (*keys, version_time_col)
            ),
        ]
    )
    # The match is inclusive, so a version with the same timestamp as the row must sort inside the row's window frame.
    tiebreaker = 1 if forward else -1
    left = rows.selectExpr("*", f"{time_col} AS _time", "0 AS _side")
    right = versions.selectExpr(
        *keys,
        f"{version_time_col} AS _time",
        f"{tiebreaker} AS _side",
        f"struct({fields}) AS _version",
    )
    aggregates = {
        "_nearest": RunningAggregate(
            "min" if forward else "max", "_version", following=forward
        )
    }
    return (
        with_running_aggregates(
            union_by_name([left, right]),
            keys,
            ["_time", "_side"],
            aggregates,
            hot,
            tasks,
        )
        .where("_side = 0")
        .selectExpr(
            "* EXCEPT (_time, _side, _version, _nearest)",
            "if(_time IS NULL, NULL, _nearest) AS nearest",
        )
    )
