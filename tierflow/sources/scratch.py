"""Scratch storage in the cluster's shared checkpoint directory, retained until the application exits.

Intermediate results are written there as Parquet. This truncates their lineage in a way that survives executor
loss, and gives the optimizer accurate size statistics, so it broadcasts them only when they are small.
"""

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tierflow.frames import broadcast_if_small, observe_metrics, estimate_row_bytes
from tierflow.sources.files import TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_active_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def create_scratch_folder(spark: SparkSession, label: str) -> TemporaryFolder:
    """Create an empty directory that every executor can access."""
    folder = TemporaryFolder(spark, _get_shared_root(spark), f"tierflow-{label}")
    if scope := _active_scope.get():
        scope.callback(folder.remove)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch directories this thread created in the block, so streams do not accumulate them."""
    with ExitStack() as scope:
        scope.callback(_active_scope.reset, _active_scope.set(scope))
        yield


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Materialize `rows` to avoid recomputation in a plan that reads them several times."""
    materialized_df, _ = StagingTable(label).save(rows)
    return materialized_df


def materialize_lookup(rows: DataFrame, label: str) -> DataFrame:
    """Materialize the smaller side of a join, and broadcast it if it is small enough.

    Otherwise it feeds the join directly from a shuffle, which lets adaptive query execution split skewed partitions.
    """
    materialized_df, metrics = StagingTable(label).save(
        rows, bytes=f"sum({estimate_row_bytes(rows.columns)})"
    )
    return broadcast_if_small(materialized_df, metrics["bytes"])


class StagingTable:
    """Stores the latest result of a computation. Iterative algorithms replace it on each iteration."""

    def __init__(self, label: str):
        self._label = label
        self._folder: TemporaryFolder | None = None

    def save(
        self, rows: DataFrame, /, **metric_exprs: str
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Materialize `rows` and collect the requested metrics, then delete the previously saved result."""
        spark = rows.sparkSession
        previous_folder, self._folder = self._folder, create_scratch_folder(
            spark, self._label
        )
        path = f"{self._folder.path}/rows"
        metrics = observe_metrics(
            lambda observed_df: observed_df.write.parquet(path), rows, **metric_exprs
        )
        if previous_folder:
            previous_folder.remove()
        return spark.read.schema(rows.schema).parquet(path), metrics


def _get_shared_root(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a directory in the SQL warehouse, which executors also share."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    return (
        checkpoint_dir.rstrip("/")
        if checkpoint_dir
        else f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/tierflow-scratch"
    )
