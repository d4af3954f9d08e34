"""Deterministic deduplication by key."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierflow.functions.sql import identifier_list, quoted


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: str
) -> DataFrame:
    """Return the row with the greatest `order_by` values for each key. Nulls sort lowest.

    Ties are broken by the greatest remaining columns, left to right, so the result is independent of row order
    and a retried task picks the same row. Null keys are grouped like any other value. Using an aggregation
    instead of a window means each task shuffles one row per key, regardless of the number of duplicates.
    Named SQL `aggregates` are computed over all rows of the key and added as columns.
    """
    return _deduplicate_by_key(rows, rows.columns, keys, order_by, "max", aggregates)


def earliest_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Like `latest_per_key`, but return the row that sorts first."""
    return _deduplicate_by_key(rows, rows.columns, keys, order_by, "min", {})


def deduplicate_stream(
    stream: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ()
) -> DataFrame:
    """Emit each key only once in update mode, using its earliest row in the first micro-batch that contains it.

    `dropDuplicates` would keep an arbitrary row and shuffle all duplicates of a row to one task.
    """
    # In a streaming query, current_timestamp() is the micro-batch timestamp and is stable across retries.
    timestamped_df = stream.selectExpr("*", "current_timestamp() AS _batch_time")
    new_key_flag = {"_unseen": "min(_batch_time) = max(_batch_time)"}
    return (
        _deduplicate_by_key(
            timestamped_df, stream.columns, keys, order_by, "min", new_key_flag
        )
        .where("_unseen")
        .drop("_unseen")
    )


def _deduplicate_by_key(
    rows: DataFrame,
    columns: Sequence[str],
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_function: str,
    aggregates: Mapping[str, str],
) -> DataFrame:
    sort_columns = [
        name for name in dict.fromkeys([*order_by, *columns]) if name not in keys
    ]
    agg_exprs = {
        "_row": (
            f"{agg_function}(struct({identifier_list(sort_columns)}))"
            if sort_columns
            else "count(*)"
        ),
        **aggregates,
    }
    return (
        rows.groupBy(*map(quoted, keys))
        .agg(
            *[F.expr(f"{aggregate} AS {name}") for name, aggregate in agg_exprs.items()]
        )
        .selectExpr(
            *[
                quoted(name) if name in keys else f"_row.{quoted(name)}"
                for name in columns
            ],
            *aggregates,
        )
    )
