"""Helpers for creating, unioning and collecting metrics on DataFrames."""

from collections.abc import Callable, Iterable, Sequence
from functools import reduce
from queue import Empty, SimpleQueue
from threading import Thread
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tierflow.functions.sql import quoted

# A join side only gets a broadcast hint if its measured size is within this limit.
MAX_BROADCAST_BYTES = 64 << 20

_OBSERVATION_WAIT_SECONDS = 120


def small_frame(
    spark: SparkSession, rows: Sequence[tuple], columns: StructType | str
) -> DataFrame:
    """Create a small or empty DataFrame, such as a run report. Uses Arrow to avoid starting Python workers."""
    schema = StructType.fromDDL(columns) if isinstance(columns, str) else columns
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )
    return spark.createDataFrame(table, schema)


def union_by_name(dfs: Iterable[DataFrame | None]) -> DataFrame:
    """Union DataFrames by column name, skipping `None`. Keeps duplicates and fills missing columns with null."""
    present_dfs = [df for df in dfs if df is not None]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), present_dfs
    )


def observe_metrics(
    action: Callable[[DataFrame], object], rows: DataFrame, /, **metrics: str
) -> dict[str, Any]:
    """Apply `action`, such as a write, to `rows` and compute named SQL aggregates over them in the same pass.

    Metrics arrive through Spark's event queue, which can drop events under heavy load. If they do not arrive
    before the timeout, they are recomputed in a separate aggregation.
    """
    if not metrics:
        action(rows)
        return {}
    aggregates = [
        F.expr(f"{aggregate} AS {name}") for name, aggregate in metrics.items()
    ]
    observation = Observation()
    result_queue = SimpleQueue()
    action(rows.observe(observation, *aggregates))
    Thread(target=lambda: result_queue.put(observation.get), daemon=True).start()
    try:
        return result_queue.get(timeout=_OBSERVATION_WAIT_SECONDS)
    except Empty:
        return rows.agg(*aggregates).first().asDict()


def fits_broadcast(size_bytes: int | None) -> bool:
    return (size_bytes or 0) <= MAX_BROADCAST_BYTES


def broadcast_if_small(rows: DataFrame, size_bytes: int | None) -> DataFrame:
    """Add a broadcast hint if `size_bytes` is within the broadcast limit; otherwise return `rows` unchanged."""
    return F.broadcast(rows) if fits_broadcast(size_bytes) else rows


def estimate_row_bytes(columns: Iterable[str]) -> str:
    """Return a SQL expression that conservatively estimates the broadcast size of `columns` in bytes per row."""
    return " + ".join(
        [
            "64",
            *(f"coalesce(octet_length(string({quoted(name)})), 0)" for name in columns),
        ]
    )


def input_bytes(rows: DataFrame) -> int:
    """Return the total size of the sources of `rows` from plan statistics. Unknown sizes count as very large."""
    sources = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(
        int(str(sources.apply(index).stats().sizeInBytes()))
        for index in range(sources.size())
    )
