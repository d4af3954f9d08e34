"""Sessionization and overlap detection for time intervals bounded by `starts` and `ends`."""

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tierflow.functions.sql import array_of
from tierflow.functions.times import microseconds_between, seconds_between, time_bucket
from tierflow.operators.running import RunningAggregate, with_running_aggregates
from tierflow.operators.skew import HotKeyPredicate, find_hot_keys, salted_join
from tierflow.sources.scratch import StagingTable

_LENGTH = microseconds_between("starts", "ends")
_PREVIOUS_MAX_END = {"_earlier_end": RunningAggregate("max", "ends")}

# Bucket width grows by this factor at each level of the time grid.
_GRID_STEP = 8


def with_incremental_duration(
    intervals: DataFrame, key: str, hot: HotKeyPredicate
) -> DataFrame:
    """Add `added_microseconds`, the duration not already covered by earlier intervals with the same key."""
    duration_expr = microseconds_between("greatest(starts, _earlier_end)", "ends")
    windowed_df = with_running_aggregates(
        intervals, [key], ["starts"], _PREVIOUS_MAX_END, hot
    )
    return windowed_df.selectExpr(
        "* EXCEPT (_earlier_end)", f"greatest(0, {duration_expr}) AS added_microseconds"
    )


def preaggregate_intervals(
    intervals: DataFrame, key: str, gap_minutes: int
) -> DataFrame:
    """Merge intervals that start in the same `gap_minutes`-wide bucket and sum their other columns.

    Such intervals always belong to the same session. The result has at most one row per key and bucket.
    """
    measure_columns = [
        name for name in intervals.columns if name not in (key, "starts", "ends")
    ]
    agg_exprs = [
        "min(starts) AS starts",
        "max(ends) AS ends",
        *[f"sum({name}) AS {name}" for name in measure_columns],
    ]
    bucket = F.expr(f"{time_bucket('starts', gap_minutes * 60_000_000)} AS _cell")
    return intervals.groupBy(key, bucket).agg(*map(F.expr, agg_exprs)).drop("_cell")


def group_by_session(intervals: DataFrame, key: str, gap_minutes: int) -> GroupedData:
    """Group intervals into sessions. A new session starts more than `gap_minutes` after all earlier intervals end.

    A single task sorts all intervals of a key, so reduce them with `preaggregate_intervals` first.
    """
    gap_duration = f"make_interval(0, 0, 0, 0, 0, {gap_minutes}, {_LENGTH} * 0.000001)"
    return intervals.groupBy(key, F.expr(f"session_window(starts, {gap_duration})"))


def find_overlapping_pairs(
    intervals: DataFrame, key: str, hot: HotKeyPredicate
) -> DataFrame:
    """Return `key`, `low_id`, `high_id` and `overlap_seconds` for overlapping intervals with the same key.

    Intervals must have a unique `id` and a positive duration; adjacent intervals do not overlap. One sorted
    pass drops the intervals with no overlap. Two of the rest overlap if and only if one starts within the
    other, so each is assigned to a time grid level with buckets about its own length, and joined only to the
    intervals that start in its one or two buckets. This splits hot keys by time and finds each pair once.
    """
    aggregates = {
        **_PREVIOUS_MAX_END,
        "_next_start": RunningAggregate("min", "starts", following=True),
    }
    overlapping_df, metrics = StagingTable("overlaps").save(
        with_running_aggregates(intervals, [key], ["starts", "id"], aggregates, hot)
        .where("_earlier_end > starts OR _next_start < ends")
        .selectExpr(
            key,
            "id",
            "starts",
            "ends",
            f"int(ceil(log({_GRID_STEP}, {_LENGTH}))) AS level",
        ),
        levels="coalesce(bit_or(shiftleft(1, level)), 1)",
    )
    levels = [
        level
        for level in range(metrics["levels"].bit_length())
        if metrics["levels"] >> level & 1
    ]
    first_bucket, last_bucket = (
        time_bucket(column, f"bigint(pow({_GRID_STEP}, level))")
        for column in ("starts", "ends")
    )

    join_keys = [key, "level", "cell"]
    covered_buckets = overlapping_df.selectExpr(
        key,
        "level",
        f"explode(sequence({first_bucket}, {last_bucket})) AS cell",
        "struct(starts, id, ends) AS earlier",
    )
    start_buckets = overlapping_df.selectExpr(
        key, "id", "starts", "ends", f"explode({array_of(levels)}) AS level"
    )
    start_buckets = start_buckets.selectExpr("*", f"{first_bucket} AS cell")
    return (
        salted_join(
            start_buckets,
            covered_buckets,
            join_keys,
            find_hot_keys(start_buckets, join_keys),
        )
        .where("(earlier.starts, earlier.id) < (starts, id) AND starts < earlier.ends")
        .selectExpr(
            key,
            "least(id, earlier.id) AS low_id",
            "greatest(id, earlier.id) AS high_id",
            f"{seconds_between('starts', 'least(ends, earlier.ends)')} AS overlap_seconds",
        )
    )
