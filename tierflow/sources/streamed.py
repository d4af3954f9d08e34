"""Plain Parquet tables that a stream appends to through Spark's file sink, which writes each batch exactly once.

Any Spark code can read these directories as a batch or streaming source.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tierflow.functions.sql import empty_query, quoted
from tierflow.session import allow_unsorted_writes, temporary_settings
from tierflow.sources.files import FileSystem
from tierflow.sources.tables import COMPRESSED_PARQUET_OPTIONS
from tierflow.sources.versions import VersionPointer

# The 1-based sequence number of the data drop (ingestion run) that loaded a bronze row.
DROP_NO = "drop_no"

# Maximum bytes per micro-batch when processing a backlog of files. A larger file gets a batch of its own.
BATCH_BYTES_SETTING = "spark.tierflow.batchBytes"
_DEFAULT_BATCH_BYTES = 64 << 30


def create_file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a file stream reader that uses the session's batch size limit."""
    return spark.readStream.option(
        "maxBytesPerTrigger",
        spark.conf.get(BATCH_BYTES_SETTING, str(_DEFAULT_BATCH_BYTES)),
    )


class StreamedTable:
    """A Parquet table that a stream writes to `path`. It exists once the first streaming run has completed."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        self._runs = VersionPointer(spark, f"{self.path}/_runs")

    @property
    def exists(self) -> bool:
        return bool(self._runs.value)

    @property
    def schema(self) -> StructType:
        if not self.exists:
            raise FileNotFoundError(f"no table at {self.path}")
        return StructType.fromJson(self._runs.value["schema"])

    def read(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.path)

    def count(self) -> int:
        return self.read().count() if self.exists else 0

    def follow(self, schema: StructType | str | None = None) -> DataFrame:
        """Read the table as a stream. Pass `schema` to start reading before the table exists."""
        reader = create_file_stream_reader(self.spark).schema(schema or self.schema)
        if not self.exists:
            FileSystem(self.spark, self.path).make_folder(self.path)
        return reader.parquet(self.path)

    def as_sql(self) -> str:
        """Return a SQL query over the directory, for defining a view. It does not depend on the number of files."""
        return (
            empty_query(self.schema)
            if self.read().isEmpty()
            else f"SELECT * FROM parquet.{quoted(self.path)}"
        )

    def append(self, stream_df: DataFrame, checkpoint_dir: str) -> None:
        """Append all available data not yet recorded in the checkpoint, then stop the query."""
        self._catch_up(stream_df, checkpoint_dir)
        if not self.exists:
            self._runs.publish({"schema": stream_df.schema.toNullable().jsonValue()})

    def _catch_up(
        self, stream_df: DataFrame, checkpoint_dir: str, *partition_by: str
    ) -> None:
        # A new checkpoint would restart batch IDs from zero, and the sink would skip them as already committed.
        if self.exists and not FileSystem(self.spark, checkpoint_dir).exists(
            checkpoint_dir
        ):
            raise ValueError(
                f"{self.path} was not written from the checkpoint {checkpoint_dir}"
            )
        if (
            self.exists
            and stream_df.schema.simpleString() != self.schema.simpleString()
        ):
            raise ValueError(
                f"{self.path} holds {self.schema.simpleString()}, not {stream_df.schema.simpleString()}"
            )
        if partition_by:
            allow_unsorted_writes(self.spark)
        writer = stream_df.writeStream.trigger(availableNow=True).option(
            "checkpointLocation", checkpoint_dir
        )
        # The file sink reads `parquet.*` settings from the session config, not from the writer options.
        parquet_settings = {
            name: value
            for name, value in COMPRESSED_PARQUET_OPTIONS.items()
            if name.startswith("parquet.")
        }
        with temporary_settings(self.spark, parquet_settings):
            query = writer.start(
                self.path,
                "parquet",
                partitionBy=partition_by,
                **COMPRESSED_PARQUET_OPTIONS,
            )
        query.awaitTermination()


class DropTable(StreamedTable):
    """A bronze table partitioned by `DROP_NO`, with one partition per data drop (an ingestion run that added rows).

    The number is assigned per run, not per micro-batch, and an interrupted run resumes with the same number.
    """

    @property
    def exists(self) -> bool:
        return "last_drop" in self._runs.value

    @property
    def last_drop(self) -> int:
        return self._runs.value.get("last_drop", 0)

    @property
    def withdrawn(self) -> list[int]:
        return self._runs.value.get("withdrawn", [])

    def read(self, after_drop_no: int = 0) -> DataFrame:
        """Read the completed drops numbered above `after_drop_no`, excluding soft-deleted ones."""
        return (
            super()
            .read()
            .where(
                f"{DROP_NO} > {after_drop_no} AND {DROP_NO} <= {self.last_drop} AND {self._is_valid}"
            )
        )

    def count(self) -> int:
        return self._runs.value.get("rows", 0)

    def follow(self, schema: StructType | str | None = None) -> DataFrame:
        return super().follow(schema).where(self._is_valid)

    def as_sql(self) -> str:
        return (
            f"SELECT * FROM ({super().as_sql()}) WHERE {self._is_valid}"
            if self.withdrawn
            else super().as_sql()
        )

    def withdraw(self, drop_no: int) -> None:
        """Soft-delete a drop. Its files remain, so code that reads the directory directly must filter it out."""
        if row_count := self.read().where(f"{DROP_NO} = {drop_no}").count():
            metadata_updates = {
                "withdrawn": [*self.withdrawn, drop_no],
                "rows": self.count() - row_count,
            }
            self._runs.publish(self._runs.value | metadata_updates)

    def append(
        self, stream_df: DataFrame, checkpoint_dir: str, after_drop_no: int = 0
    ) -> None:
        """Append one drop, numbered above both the last drop and `after_drop_no` so tables can share a sequence."""
        drop_no = max(self.last_drop, after_drop_no) + 1
        numbered_df = stream_df.selectExpr("*", f"{drop_no} AS {DROP_NO}")
        self._catch_up(numbered_df, checkpoint_dir, DROP_NO)
        schema = numbered_df.schema.toNullable()
        new_row_count = (
            self.spark.read.schema(schema)
            .parquet(self.path)
            .where(f"{DROP_NO} > {self.last_drop}")
            .count()
        )
        if new_row_count or not self.exists:
            metadata_updates = {
                "schema": schema.jsonValue(),
                "last_drop": drop_no if new_row_count else 0,
                "rows": self.count() + new_row_count,
            }
            self._runs.publish(self._runs.value | metadata_updates)

    @property
    def _is_valid(self) -> str:
        return (
            " AND ".join(f"{DROP_NO} != {drop_no}" for drop_no in self.withdrawn)
            or "true"
        )
