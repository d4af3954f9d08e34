"""Exact ranks and medians, computed from value counts to avoid sorting every row of a group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierflow.functions.sql import identifier_list
from tierflow.operators.running import RunningAggregate, with_running_aggregates
from tierflow.operators.skew import HotKeyPredicate, find_hot_keys, salted_join


def get_top_k_per_key(
    df: DataFrame, keys: Sequence[str], order_by: str, k: int, rank_column: str
) -> DataFrame:
    """Return each key's top `k` rows by the SQL `order_by`, ranked from 1. Tasks prune rows before the shuffle."""
    row_number_expr = (
        f"row_number() OVER (PARTITION BY {identifier_list(keys)} ORDER BY {order_by})"
    )
    return df.selectExpr("*", f"{row_number_expr} AS {rank_column}").where(
        f"{rank_column} <= {k}"
    )


def with_rows_below(df: DataFrame, keys: Sequence[str], value_column: str) -> DataFrame:
    """Add `rows_below`: the number of rows with the same key and a strictly smaller `value_column` (must be non-null).

    Null keys are grouped like any other value. `df` is read several times, so it should be materialized.
    """
    cumulative_counts = _with_count_below(
        df.groupBy(*keys, value_column).count(),
        keys,
        value_column,
        find_hot_keys(df, keys),
    )
    join_key_expr = f"struct({identifier_list([*keys, value_column])}) AS _place"
    keyed_df = df.selectExpr("*", join_key_expr)
    hot_join_keys = find_hot_keys(keyed_df, ["_place"])
    return salted_join(
        keyed_df,
        cumulative_counts.selectExpr(join_key_expr, "rows_below"),
        ["_place"],
        hot_join_keys,
    ).drop("_place")


def exact_median(
    value_counts: DataFrame,
    keys: Sequence[str],
    value_column: str,
    hot: HotKeyPredicate,
) -> DataFrame:
    """Return the `median` for each key, averaging the two middle values if the row count is even.

    `value_counts` has one row per key and non-null value, with its `count` and the key's `total` count.
    """
    return (
        _with_count_below(value_counts, keys, value_column, hot)
        .where("2 * rows_below <= total AND total <= 2 * (rows_below + count)")
        .groupBy(*keys)
        .agg(F.expr(f"avg({value_column}) AS median"))
    )


def _with_count_below(
    value_counts: DataFrame,
    keys: Sequence[str],
    value_column: str,
    hot: HotKeyPredicate,
) -> DataFrame:
    cumulative_counts = with_running_aggregates(
        value_counts,
        keys,
        [value_column],
        {"_below": RunningAggregate("sum", "count")},
        hot,
    )
    return cumulative_counts.selectExpr(
        "* EXCEPT (_below)", "coalesce(_below, 0) AS rows_below"
    )
