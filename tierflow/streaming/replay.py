"""Replay archived data through a streaming job, to backfill its table or to test the job."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tierflow.functions.sql import array_of
from tierflow.session import get_parallelism
from tierflow.sources.scratch import create_scratch_folder
from tierflow.sources.tables import COMPRESSED_PARQUET_OPTIONS, Table
from tierflow.streaming.sinks import Sink

NUM_REPLAY_BATCHES = 3

# With smaller files or more state partitions, the overhead would outweigh the extra parallelism.
_LEAST_ROWS_PER_FILE = 3000
_ROWS_PER_STATE_PARTITION = 50_000


@dataclass(frozen=True)
class Instalments:
    """Batches of archived rows in replay order, with the approximate row count per batch."""

    parts: Sequence[DataFrame]
    rows_each: int = 0

    @classmethod
    def along(
        cls, df: DataFrame, order_column: str, num_batches: int = NUM_REPLAY_BATCHES
    ) -> "Instalments":
        """Split `df` into up to `num_batches` similarly sized ranges of `order_column`, a non-null integer column."""
        probabilities = array_of(
            f"{(i + 1) / num_batches}D" for i in range(num_batches)
        )
        row_count, quantiles = df.selectExpr(
            "count(*)", f"percentile_approx({order_column}, {probabilities}, 100)"
        ).first()
        boundaries = sorted(set(quantiles[:-1])) if row_count else []
        if not boundaries:
            return cls([df], row_count)
        inner_predicates = [
            f"{order_column} > {low} AND {order_column} <= {high}"
            for low, high in pairwise(boundaries)
        ]
        predicates = [
            f"{order_column} <= {boundaries[0]}",
            *inner_predicates,
            f"{order_column} > {boundaries[-1]}",
        ]
        return cls(
            [df.where(predicate) for predicate in predicates],
            row_count // len(predicates),
        )

    def arrive(self, batch_index: int, staging_path: str) -> DataFrame:
        """Append the given batch, if it exists, to `staging_path` and return a stream over that folder.

        The batch is split into enough files to use all cores.
        """
        spark = self.parts[0].sparkSession
        if batch_index < len(self.parts):
            rows_per_file = max(
                self.rows_each // get_parallelism(spark), _LEAST_ROWS_PER_FILE
            )
            writer = self.parts[batch_index].write.options(
                **COMPRESSED_PARQUET_OPTIONS, maxRecordsPerFile=rows_per_file
            )
            writer.mode("append").parquet(staging_path)
        return spark.readStream.schema(self.parts[0].schema).parquet(staging_path)


def replay_batches(job: Callable[..., StreamingQuery], *inputs: Instalments) -> Table:
    """Run `job(*streams, sink)` over the batches of each input and return the output table.

    The job is started once per batch and stops after processing the available data, so every run after
    the first resumes from the checkpoint.
    """
    spark = inputs[0].parts[0].sparkSession
    root = create_scratch_folder(spark, "replay").path
    staging_folder = create_scratch_folder(spark, "inboxes")
    num_partitions = min(
        2 + sum(source.rows_each for source in inputs) // _ROWS_PER_STATE_PARTITION,
        get_parallelism(spark),
    )
    for batch_index in range(max(len(source.parts) for source in inputs)):
        streams = [
            source.arrive(batch_index, f"{staging_folder.path}/{index}")
            for index, source in enumerate(inputs)
        ]
        sink = Sink(
            Table(spark, f"{root}/table"),
            f"{root}/checkpoint",
            state_partitions=num_partitions,
        )
        job(*streams, sink).awaitTermination()
    staging_folder.remove()
    return Table(spark, f"{root}/table")
