from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException

from tests.comparing import assert_rows, get_physical_plan
from tierflow.sources import tables, versions
from tierflow.sources.partitioning import ID_PARTITIONS_SETTING, id_partition_expr
from tierflow.sources.tables import IS_FINAL, Table

ROW_SCHEMA = "id int, name string"


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "a table"))


def reopen_table(table):
    return Table(table.spark, table.path)


def rewrite(table, df):
    table.partitions_for(df, "id div 10").replace(df)


def test_table_exists_from_first_write_until_dropped(table, frame):
    with pytest.raises(FileNotFoundError):
        table.read()
    assert table.replace(frame([], ROW_SCHEMA)) == 0
    assert reopen_table(table).read().columns == ["id", "name"]
    table.drop()
    assert not reopen_table(table).exists


def test_self_overwrite_preserves_reader_snapshot(table, frame):
    table.replace(frame([(1, "a")], ROW_SCHEMA))
    snapshot_df = table.read()
    table.replace(snapshot_df.selectExpr("id + 1 AS id", "name"))
    assert_rows(reopen_table(table).read(), [(2, "a")])
    assert_rows(snapshot_df, [(1, "a")])


def test_failed_write_leaves_table_unchanged_and_can_be_retried(spark, table, frame):
    table.append(frame([(1, "a")], ROW_SCHEMA), progress=1)
    with pytest.raises(PySparkException, match="lost"):
        table.append(
            spark.range(8).selectExpr(
                "int(id) AS id", "if(id = 7, raise_error('lost'), 'b') AS name"
            ),
            2,
        )
    table = reopen_table(table)
    assert (table.progress, table.count()) == (1, 1)
    table.append(frame([(2, "b")], ROW_SCHEMA), progress=2)
    assert_rows(table.read(), [(1, "a"), (2, "b")])


def test_task_retries_do_not_duplicate_rows_or_inflate_counts(spark, table):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("executor lost")

    assert (
        table.append(
            spark.range(1000, numPartitions=2).mapInArrow(
                fail_first_attempt, "id bigint"
            )
        )
        == 1000
    )
    assert_rows(table.read(), [(row_id,) for row_id in range(1000)])


def test_reads_and_overwrites_only_affected_partitions(spark, table, frame):
    rewrite(table, frame([(1, "a"), (2, "a"), (11, "a"), (25, "a")], ROW_SCHEMA))
    unaffected_dirs = table.folders(["0", "2"])
    updates_df = frame([(12, "b"), (30, "b")], ROW_SCHEMA)
    assert_rows(table.partitions_for(updates_df, "id div 10").read(), [(11, "a")])
    assert_rows(
        table.partitions_for(updates_df, "id div 10", and_later=True).read(),
        [(11, "a"), (25, "a")],
    )
    rewrite(table, updates_df)
    expected = [(1, "a"), (2, "a"), (12, "b"), (25, "a"), (30, "b")]
    assert_rows(reopen_table(table).read(), expected)
    assert_rows(spark.sql(table.as_sql()), expected)
    assert_rows(table.changed_since(1).read(), [(12, "b"), (30, "b")])
    assert table.count() == 5 and table.folders(["0", "2"]) == unaffected_dirs
    assert not any(
        operator in get_physical_plan(table.read())
        for operator in ("Join", "Exchange", "Union")
    )


def test_final_rows_are_retained_but_excluded_from_partition_reads(table, frame):
    for name in "ab":
        rewrite(
            table,
            frame(
                [(1, name, True), (2, name, False)], f"{ROW_SCHEMA}, {IS_FINAL} boolean"
            ),
        )
    assert_rows(table.read(), [(1, "a"), (1, "b"), (2, "b")])
    assert_rows(table.read(["0"]), [(2, "b")])


def test_deleting_all_rows_preserves_schema(spark, table, frame):
    rewrite(table, frame([(1, "a")], ROW_SCHEMA))
    table.changed_since(0).replace(frame([], ROW_SCHEMA))
    assert (
        table.read().dtypes
        == spark.sql(table.as_sql()).dtypes
        == [("id", "int"), ("name", "string")]
    )
    assert reopen_table(table).count() == 0


def test_range_partitions_ids_of_any_type_and_buckets_other_keys(spark, frame):
    keys_df = frame(
        [("7",), ("ORD2000001",), ("9" * 19,), ("no number",), (None,)], "id string"
    )
    assert_rows(
        keys_df.selectExpr(f"greatest({id_partition_expr(spark, 'id')}, -1)"),
        [(0,), (2,), (-1,), (-1,), (-1,)],
    )
    assert_rows(
        spark.range(2000001, 2000002).selectExpr(id_partition_expr(spark, "id")), [(2,)]
    )


def test_rejects_schema_or_partitioning_mismatch(table, frame):
    df = frame([(1, "a")], ROW_SCHEMA)
    rewrite(table, df)
    with pytest.raises(ValueError, match="holds"):
        rewrite(table, df.drop("name"))
    with pytest.raises(ValueError, match="partitioned by"):
        table.partitions_for(df, "id div 5").replace(df)
    with pytest.raises(ValueError, match="partitioned by"):
        table.append(df)


def test_second_concurrent_writer_fails(table, frame):
    stale_table = reopen_table(table)
    table.append(frame([(1, "a")], ROW_SCHEMA))
    with pytest.raises(FileExistsError):
        stale_table.append(frame([(2, "b")], ROW_SCHEMA))
    assert_rows(reopen_table(table).read(), [(1, "a")])


def test_finds_latest_version_across_subdirectories(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(versions, "_VERSIONS_PER_FOLDER", 3)
    for version in range(1, 12):
        versions.VersionPointer(spark, str(tmp_path)).publish({"written": version})
    (tmp_path / "0000004").mkdir()
    assert versions.VersionPointer(spark, str(tmp_path)).value == {"written": 11}


def test_replaced_files_are_listed_as_expired_but_not_deleted(table, frame):
    rewrite(table, frame([(1, "a"), (11, "a")], ROW_SCHEMA))
    rewrite(table, frame([(1, "b")], ROW_SCHEMA))
    expired_paths = [Path(path.removeprefix("file:")) for path in table.expired_paths()]
    assert [path.name for path in expired_paths] == ["_part=0", "0000000001.json"]
    assert all(path.exists() for path in expired_paths)
    table.drop()
    assert len(table.expired_paths()) == 4


def test_auto_cleanup_deletes_only_own_replaced_files(table, frame):
    rewrite(table, frame([(1, "a")], ROW_SCHEMA))
    auto_cleanup_table = Table(table.spark, table.path, tidy=True)
    for name in "bcd":
        rewrite(auto_cleanup_table, frame([(1, name)], ROW_SCHEMA))
    assert sorted(
        write_dir.name[:7] for write_dir in Path(table.path).glob("write-*")
    ) == ["write-1", "write-4"]
    assert_rows(auto_cleanup_table.read(), [(1, "d")])


def test_partition_count_is_bounded_for_sparse_ids(spark, table, setting):
    setting(ID_PARTITIONS_SETTING, 8)
    df = spark.range(500).selectExpr("pmod(xxhash64(id), 1000000000000000) AS id")
    table.partitions_for(df, id_partition_expr(spark, "id")).replace(df)
    assert len(table.folders()) == 8 and table.read().count() == 500


def test_in_place_rows_are_compacted_when_small_files_accumulate(
    table, frame, monkeypatch
):
    monkeypatch.setattr(tables, "_SMALL_FILES_PER_PARTITION", 2)
    for row_id in range(5):
        df = frame([(row_id, "a")], ROW_SCHEMA)
        affected_partitions = table.partitions_for(df, "id div 10")
        affected_partitions.replace(df, in_place=affected_partitions.read())
        assert len(table.read().inputFiles()) <= 3
    assert_rows(table.read(), [(row_id, "a") for row_id in range(5)])


def test_only_large_colocated_groups_skip_shuffle(spark, table):
    df = spark.range(20_002, numPartitions=1)
    to_shuffle_df, colocated_df = table.partitions_for(
        df, "id div 20000"
    ).split_grouped(df)
    assert_rows(to_shuffle_df, [(20_000,), (20_001,)])
    assert colocated_df.count() == 20_000
