"""Message topics backed by Kafka or by Parquet folders that emulate it.

Both backends are read and written on the executors. Consumed messages have a `message_id`, a
`published_at` timestamp and a string `value`; produced messages have a binary `key` and `value`.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from tierflow.frames import small_frame
from tierflow.functions.sql import timestamp_ntz_literal
from tierflow.sources.files import FileSystem
from tierflow.sources.streamed import create_file_stream_reader

MESSAGE_SCHEMA = "message_id bigint, published_at timestamp_ntz, value string"

# Bits reserved for the Kafka partition number in a message id.
_PARTITION_BITS = 16


class Topics(Protocol):
    """A storage backend for message topics."""

    def read(self, spark: SparkSession, topic: str) -> DataFrame:
        """Read all messages currently in the topic as a batch."""

    def stream(self, spark: SparkSession, topic: str) -> DataFrame:
        """Stream the topic, starting from the earliest message."""

    def write(self, messages: DataFrame, topic: str) -> None:
        """Append messages to the topic, blocking until all of them are stored."""


@dataclass(frozen=True)
class KafkaTopics:
    """Topics on a Kafka cluster. Requires Spark's Kafka connector; `options` are passed through to it."""

    servers: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def read(self, spark: SparkSession, topic: str) -> DataFrame:
        reader = spark.read.format("kafka").options(**self.read_options(spark, topic))
        return self.as_messages(reader.option("endingOffsets", "latest").load())

    def stream(self, spark: SparkSession, topic: str) -> DataFrame:
        return self.as_messages(
            spark.readStream.format("kafka")
            .options(**self.read_options(spark, topic))
            .load()
        )

    def write(self, messages: DataFrame, topic: str) -> None:
        options = {
            **self.options,
            "kafka.bootstrap.servers": self.servers,
            "topic": topic,
        }
        messages.select("key", "value").write.format("kafka").options(**options).mode(
            "append"
        ).save()

    def read_options(self, spark: SparkSession, topic: str) -> dict[str, str]:
        """Return the connector's read options. `minPartitions` splits a large Kafka partition across several tasks."""
        defaults = {
            "startingOffsets": "earliest",
            "minPartitions": str(spark.sparkContext.defaultParallelism),
        }
        return {
            **defaults,
            **self.options,
            "kafka.bootstrap.servers": self.servers,
            "subscribe": topic,
        }

    @staticmethod
    def as_messages(records: DataFrame) -> DataFrame:
        """Convert Kafka records to messages, with unique ids that increase within each partition."""
        return records.selectExpr(
            f"shiftleft(offset, {_PARTITION_BITS}) + partition AS message_id",
            "CAST(timestamp AS timestamp_ntz) AS published_at",
            "string(value) AS value",
        )


@dataclass(frozen=True)
class FolderTopics:
    """Topics stored as Parquet at `<root>/<topic><suffix>`, each with a single writer. A missing topic reads as empty.

    `published_before` limits reads to messages published before that time.
    """

    root: str
    suffix: str = ""
    published_before: datetime | None = None

    def path(self, topic: str) -> str:
        return f"{self.root}/{topic}{self.suffix}"

    def exists(self, spark: SparkSession, topic: str) -> bool:
        return FileSystem(spark, self.root).exists(self.path(topic))

    def read(self, spark: SparkSession, topic: str) -> DataFrame:
        if not self.exists(spark, topic):
            return small_frame(spark, [], MESSAGE_SCHEMA)
        return self._visible(
            spark.read.schema(MESSAGE_SCHEMA).parquet(self.path(topic))
        )

    def stream(self, spark: SparkSession, topic: str) -> DataFrame:
        if not self.exists(spark, topic):
            FileSystem(spark, self.root).make_folder(self.path(topic))
        return self._visible(
            create_file_stream_reader(spark)
            .schema(MESSAGE_SCHEMA)
            .parquet(self.path(topic))
        )

    def write(self, messages: DataFrame, topic: str) -> None:
        message_id_expr = f"{self._next_id(messages.sparkSession, topic)} + monotonically_increasing_id() AS message_id"
        output_df = messages.selectExpr(
            message_id_expr, "localtimestamp() AS published_at", "*"
        )
        output_df.write.mode("append").parquet(self.path(topic))

    def _next_id(self, spark: SparkSession, topic: str) -> int:
        if not self.exists(spark, topic):
            return 0
        existing_df = spark.read.schema(MESSAGE_SCHEMA).parquet(self.path(topic))
        return existing_df.selectExpr("coalesce(max(message_id) + 1, 0)").first()[0]

    def _visible(self, messages: DataFrame) -> DataFrame:
        if self.published_before is None:
            return messages
        return messages.where(
            f"published_at < {timestamp_ntz_literal(self.published_before)}"
        )
