import pytest
from pyspark.errors import StreamingQueryException

from tests.comparing import assert_rows
from tierflow.operators.dedup import deduplicate_stream
from tierflow.sources.tables import Table
from tierflow.streaming.replay import Instalments
from tierflow.streaming.sinks import Sink, make_partition_merge_writer

VISIT_SCHEMA = "id int, shop string"


@pytest.fixture
def run(spark, frame, tmp_path):
    """Return a function that appends visits, runs the stream and returns the distinct visit counts per shop."""

    def append_and_run(visits, crash=None, checkpoint="checkpoint"):
        frame(visits, VISIT_SCHEMA).write.mode("append").parquet(
            str(tmp_path / "inbox")
        )
        sink = Sink(
            Table(spark, str(tmp_path / "table")),
            str(tmp_path / checkpoint),
            state_partitions=2,
        )
        merge_counts = make_partition_merge_writer(
            sink.table, "0", lambda df: df.groupBy("shop").sum().toDF("shop", "count")
        )

        def write_batch(batch_df, batch_id):
            if crash != "before the write":
                merge_counts(batch_df.groupBy("shop").count(), batch_id)
            if crash:
                raise RuntimeError("crashed")

        stream_df = spark.readStream.schema(VISIT_SCHEMA).parquet(
            str(tmp_path / "inbox")
        )
        sink.start_stateful(
            deduplicate_stream(stream_df, ["id"]), write_batch
        ).awaitTermination()
        return sink.table.read()

    return append_and_run


@pytest.mark.parametrize("crash", ["before the write", "after the write"])
def test_batch_is_applied_exactly_once_after_crash(run, crash):
    run([(1, "a"), (1, "a"), (2, None)])
    with pytest.raises(StreamingQueryException, match="crashed"):
        run([(1, "a"), (3, "a"), (4, None)], crash)
    assert_rows(run([(3, "a"), (5, "b")]), [("a", 2), ("b", 1), (None, 2)])


def test_rejects_checkpoint_mismatch(run):
    run([(1, "a")])
    with pytest.raises(ValueError, match="not written from"):
        run([(2, "a")], checkpoint="other")


def test_sink_with_trigger_interval_keeps_running(spark, frame, tmp_path):
    source_dir = str(tmp_path / "inbox")
    table = Table(spark, str(tmp_path / "table"))
    frame([(1, "a")], VISIT_SCHEMA).write.parquet(source_dir)
    sink = Sink(table, str(tmp_path / "checkpoint"), interval="100 milliseconds")
    query = sink.start(
        spark.readStream.schema(VISIT_SCHEMA).parquet(source_dir), table.append
    )
    try:
        query.processAllAvailable()
        frame([(2, "b")], VISIT_SCHEMA).write.mode("append").parquet(source_dir)
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows(table.read(), [(1, "a"), (2, "b")])


@pytest.mark.parametrize(("size", "parts"), [(0, 3), (1, 3), (100, 1), (100, 4)])
def test_replay_batches_contain_each_row_once_in_order(spark, size, parts):
    batches = Instalments.along(spark.range(size), "id", parts)
    assert [
        row.id for batch_df in batches.parts for row in batch_df.orderBy("id").collect()
    ] == list(range(size))
