from unittest.mock import Mock

import pytest

from tests.comparing import assert_rows
from tierflow.sources.scratch import (
    CHECKPOINT_SETTING,
    StagingTable,
    materialize,
    create_scratch_folder,
    scratch_scope,
)


@pytest.fixture
def exists(spark):
    return create_scratch_folder(spark, "test").exists


def test_scratch_folder_is_created_under_checkpoint_dir(spark):
    assert create_scratch_folder(spark, "test").path.startswith(
        spark.conf.get(CHECKPOINT_SETTING)
    )


def test_falls_back_to_warehouse_dir_when_checkpoint_dir_is_unset(spark, tmp_path):
    mock_spark = Mock(
        _jvm=spark._jvm,
        _jsc=spark._jsc,
        conf={"spark.sql.warehouse.dir": str(tmp_path)},
    )
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    assert create_scratch_folder(mock_spark, "test").path.startswith(f"{tmp_path}/")
    mock_spark.sparkContext.setCheckpointDir.assert_not_called()


def test_staging_table_collects_metrics_and_retains_only_latest_write(spark, exists):
    staging_table = StagingTable("test")
    first_df, metrics = staging_table.save(spark.range(3), total="sum(id)")
    first_file = first_df.inputFiles()[0]
    second_df, _ = staging_table.save(first_df.selectExpr("id * 2 AS id"))
    assert metrics == {"total": 3}
    assert_rows(second_df, [(0,), (2,), (4,)])
    assert not exists(first_file)


def test_scratch_scope_deletes_only_files_created_within_it(spark, exists):
    file_before = materialize(spark.range(1), "test").inputFiles()[0]
    with scratch_scope():
        file_inside = materialize(spark.range(1), "test").inputFiles()[0]
    file_after = materialize(spark.range(1), "test").inputFiles()[0]
    assert [exists(path) for path in (file_before, file_inside, file_after)] == [
        True,
        False,
        True,
    ]
