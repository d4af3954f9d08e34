import pytest

from tierflow.session import (
    OPEN_FILES_SETTING,
    allow_unsorted_writes,
    run_in_parallel,
    temporary_settings,
)


def test_run_in_parallel_preserves_input_order(spark):
    assert run_in_parallel(
        spark, lambda size: spark.range(size).count(), [3, 1, 2]
    ) == [3, 1, 2]


def test_run_in_parallel_completes_other_tasks_when_one_fails(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(spark, lambda divisor: results.append(6 // divisor), [0, 2, 3])
    assert sorted(results) == [2, 3]


def test_temporary_settings_are_restored_after_error(spark):
    with pytest.raises(KeyError), temporary_settings(
        spark, {"spark.sql.shuffle.partitions": "3", "a.b": "c"}
    ):
        raise KeyError
    assert (
        spark.conf.get("spark.sql.shuffle.partitions"),
        spark.conf.get("a.b", None),
    ) == ("8", None)


def test_enables_unsorted_writes_unless_already_configured(spark):
    session = spark.newSession()
    allow_unsorted_writes(session)
    assert int(session.conf.get(OPEN_FILES_SETTING)) > 0
    session.conf.set(OPEN_FILES_SETTING, "0")
    allow_unsorted_writes(session)
    assert session.conf.get(OPEN_FILES_SETTING) == "0"
