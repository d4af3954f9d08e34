from threading import Event

from pyspark.sql import Observation

from tests.comparing import assert_rows, get_physical_plan
from tierflow import frames


def discard(rows):
    rows.write.format("noop").mode("overwrite").save()


def test_union_by_name_fills_missing_columns_with_nulls(frame):
    union_df = frames.union_by_name(
        [frame([(1,)], "a int"), None, frame([("x", 1)], "b string, a int")]
    )
    assert_rows(union_df, [(1, None), (1, "x")])


def test_observes_metrics_during_write(spark):
    assert frames.observe_metrics(discard, spark.range(4), total="sum(id)") == {
        "total": 6
    }
    assert frames.observe_metrics(discard, spark.range(0), rows="count(*)") == {
        "rows": 0
    }


def test_recomputes_metrics_when_observation_times_out(spark, monkeypatch):
    unblock_event = Event()
    monkeypatch.setattr(frames, "_OBSERVATION_WAIT_SECONDS", 0.01)
    monkeypatch.setattr(
        Observation, "get", property(lambda observation: unblock_event.wait())
    )
    assert frames.observe_metrics(discard, spark.range(4), total="sum(id)") == {
        "total": 6
    }
    unblock_event.set()


def test_broadcasts_only_within_size_threshold(spark):
    df = spark.range(10**9)
    for size_bytes, expected in (
        (frames.MAX_BROADCAST_BYTES, True),
        (frames.MAX_BROADCAST_BYTES + 1, False),
    ):
        assert (
            "Broadcast"
            in get_physical_plan(
                df.join(frames.broadcast_if_small(df, size_bytes), "id")
            )
        ) == expected
