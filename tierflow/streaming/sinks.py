"""Streaming sinks that write to tables.

The 1-based batch number is committed atomically with the batch's rows as the table's progress. A batch that Spark
retries after a crash is detected by its number and skipped, which gives every sink exactly-once semantics.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tierflow.frames import union_by_name
from tierflow.session import temporary_settings
from tierflow.sources.files import FileSystem
from tierflow.sources.scratch import scratch_scope
from tierflow.sources.tables import Table

BatchWriter = Callable[[DataFrame, int], object]

# Late events are never dropped, so state is never evicted. Unless the session overrides these settings, state is
# therefore stored on disk rather than on the heap, and each batch checkpoints only its changes.
ROCKSDB_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class Sink:
    """A target table and the checkpoint location of the stream that writes to it.

    By default a query stops after processing the available data. With an `interval` such as `"1 minute"` it
    keeps running and triggers a batch at that interval. `state_partitions` overrides the session's number of shuffle
    partitions for a stateful stream; it cannot change after the query's first run.
    """

    table: Table
    checkpoint: str
    interval: str | None = None
    state_partitions: int | None = None

    def start(self, stream: DataFrame, write: BatchWriter) -> StreamingQuery:
        """Call `write(batch_df, batch_no)` for each new batch. It must commit `batch_no` as the table's progress."""
        return self._start(stream, write, "append")

    def start_stateful(self, stream: DataFrame, write: BatchWriter) -> StreamingQuery:
        """Like `start`, but for a streaming aggregation. Each batch contains only the updated groups."""
        spark = stream.sparkSession
        settings = {
            name: spark.conf.get(name, default)
            for name, default in ROCKSDB_STATE_STORE_CONFIG.items()
        }
        if self.state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        with temporary_settings(spark, settings):
            return self._start(stream, write, "update")

    def side_table(self, name: str) -> Table:
        """Return an auxiliary table for the same stream, stored alongside the main table."""
        return Table(
            self.table.spark, f"{self.table.path}_{name}", tidy=self.table.tidy
        )

    def _start(
        self, stream: DataFrame, write: BatchWriter, output_mode: str
    ) -> StreamingQuery:
        self._check_checkpoint()

        def write_idempotently(batch_df: DataFrame, batch_id: int) -> None:
            if not self.table.has_reached(batch_id + 1):
                with scratch_scope():
                    write(batch_df, batch_id + 1)
            elif output_mode == "update":
                # The rows are already committed, but the state store advances only if the batch is computed.
                batch_df.write.format("noop").mode("overwrite").save()

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = stream.writeStream.outputMode(output_mode).option(
            "checkpointLocation", self.checkpoint
        )
        return writer.trigger(**trigger).foreachBatch(write_idempotently).start()

    def _check_checkpoint(self) -> None:
        """Validate that the checkpoint contains the table's last committed batch.

        A new checkpoint would restart batch numbering at 1, and its batches would be skipped as duplicates.
        """
        if self.table.progress is not None:
            offset_path = f"{self.checkpoint}/offsets/{self.table.progress - 1}"
            if not FileSystem(self.table.spark, self.checkpoint).exists(offset_path):
                raise ValueError(
                    f"{self.table.path} was not written from the checkpoint {self.checkpoint}"
                )


def cached_batch(write: BatchWriter) -> BatchWriter:
    """Decorate a writer to cache its batch during the call. Use it when the batch is read more than once."""

    def write_cached(batch_df: DataFrame, batch_no: int) -> None:
        try:
            write(batch_df.persist(), batch_no)
        finally:
            batch_df.unpersist()

    return write_cached


def make_partition_merge_writer(
    table: Table, partition_by: str, merge_fn: Callable[[DataFrame], DataFrame]
) -> BatchWriter:
    """Return a writer that merges each batch into the partitions it affects.

    `merge_fn` receives the union of the batch and the existing rows, and its result overwrites those partitions.
    """

    @cached_batch
    def write(batch_df: DataFrame, batch_no: int) -> None:
        affected_partitions = table.partitions_for(batch_df, partition_by)
        affected_partitions.replace(
            merge_fn(union_by_name([batch_df, affected_partitions.read()])), batch_no
        )

    return write
