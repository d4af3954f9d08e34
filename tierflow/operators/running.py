"""Per-key running aggregates that stay parallel on skewed data.

A window function sorts each key in a single task. Here, the rows of a hot key are instead range-partitioned into
slices of similar size. Each slice is aggregated, the partial aggregates are accumulated, and every slice is seeded
with a carry-in row that summarizes all preceding slices. Other keys use a regular window.
"""

from collections.abc import Mapping, Sequence
from math import ceil
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierflow.frames import union_by_name
from tierflow.functions.sql import identifier_list, quoted
from tierflow.operators.skew import HotKeyPredicate, get_salt_bucket_count
from tierflow.session import get_parallelism
from tierflow.sources.scratch import StagingTable, materialize

# Hot key predicate for low-cardinality inputs, where every key is too large for one task.
ALL_KEYS_HOT = "true"

_MIN_RANGE_PARTITIONS = 8
_ROWS_PER_RANGE_PARTITION = 25_000

# Even a task with little memory can sort this many rows of a few hundred bytes without spilling.
_ROWS_PER_SORT = 250_000


class RunningAggregate(NamedTuple):
    """An aggregate of the SQL expression `value` over the preceding rows, or the following rows if `following` is set."""

    function: Literal["min", "max", "sum"]
    value: str
    following: bool = False


def previous_row(*columns: str) -> RunningAggregate:
    """Build an aggregate that returns the previous row's `columns` as a struct. The sort columns must come first."""
    return RunningAggregate("max", f"struct({identifier_list(columns)})")


def estimate_sort_partitions(*dfs: DataFrame) -> int | None:
    """Return the partition count needed to sort `dfs` in memory, or None if the session has enough. Triggers a count."""
    num_partitions = ceil(
        union_by_name(df.selectExpr("1") for df in dfs).count() / _ROWS_PER_SORT
    )
    return (
        num_partitions
        if num_partitions > get_parallelism(dfs[0].sparkSession)
        else None
    )


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
    hot: HotKeyPredicate,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add a column for each of `aggregates`, computed per key. It is null where the window frame is empty.

    Each key's rows are sorted by `order_by` ascending, nulls first. Keys are distributed across
    `num_partitions` partitions, or the session default if omitted.
    """
    if hot is None:
        window_exprs = [
            _window(aggregate, aggregate.value, keys, order_by, name)
            for name, aggregate in aggregates.items()
        ]
        return _repartition_by_keys(df, keys, num_partitions).selectExpr(
            "*", *window_exprs
        )

    values_df = df.selectExpr(
        "*", *[f"{aggregate.value} AS {name}" for name, aggregate in aggregates.items()]
    )
    values_df, metrics = StagingTable("unsliced").save(
        values_df, hot_rows=f"count_if({hot})"
    )
    sliced_df = _assign_range_partitions(
        values_df.where(hot), [*keys, *order_by], metrics["hot_rows"]
    )
    carry_in_df = (
        sliced_df.groupBy(*map(quoted, keys), "_slice")
        .agg(
            *[
                F.expr(f"{aggregate.function}({name}) AS {name}")
                for name, aggregate in aggregates.items()
            ]
        )
        .selectExpr(
            *map(quoted, keys),
            "_slice",
            "true AS _carried",
            *[
                _window(aggregate, name, keys, ["_slice"], name)
                for name, aggregate in aggregates.items()
            ],
        )
    )
    window_exprs = [
        _window(aggregate, name, [*keys, "_slice"], order_by, name, first="_carried")
        for name, aggregate in aggregates.items()
    ]
    return (
        _repartition_by_keys(
            union_by_name([values_df.where(f"NOT ({hot})"), sliced_df, carry_in_df]),
            [*keys, "_slice"],
            num_partitions,
        )
        .selectExpr(*map(quoted, df.columns), *window_exprs, "_carried")
        .where("_carried IS NULL")
        .drop("_carried")
    )


def _repartition_by_keys(
    df: DataFrame, keys: Sequence[str], num_partitions: int | None
) -> DataFrame:
    """Repartition by `keys` if `num_partitions` is set. A window over the same keys reuses this shuffle."""
    return df.repartition(num_partitions, *map(quoted, keys)) if num_partitions else df


def _assign_range_partitions(
    df: DataFrame, order_by: Sequence[str], row_count: int
) -> DataFrame:
    """Add the range partition ID as `_slice`. The result is materialized because Spark picks boundaries by sampling."""
    num_partitions = min(
        _MIN_RANGE_PARTITIONS + row_count // _ROWS_PER_RANGE_PARTITION,
        get_salt_bucket_count(df.sparkSession),
    )
    tie_breaker = F.expr(f"xxhash64({identifier_list(df.columns)})")
    partitioned_df = df.repartitionByRange(
        num_partitions, *map(quoted, order_by), tie_breaker
    )
    return materialize(
        partitioned_df.selectExpr("*", "spark_partition_id() AS _slice"), "sliced"
    )


def _window(
    aggregate: RunningAggregate,
    value_expr: str,
    keys: Sequence[str],
    order_by: Sequence[str],
    alias: str,
    first: str | None = None,
) -> str:
    """Build the SQL window expression for `aggregate`. Rows where the `first` column is true sort before all others."""
    sort_exprs = [
        f"{quoted(name)} {'DESC' if aggregate.following else 'ASC'}"
        for name in order_by
    ]
    if first:
        sort_exprs.insert(0, f"{first} DESC")
    return f"""{aggregate.function}({value_expr}) OVER (
        PARTITION BY {identifier_list(keys)} ORDER BY {", ".join(sort_exprs)} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS {alias}"""
