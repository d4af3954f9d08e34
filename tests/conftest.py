"""Shared SparkSession and test data fixtures."""

import os
from collections.abc import Callable, Iterator
from functools import partial

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests import archives
from tierflow.frames import small_frame
from tierflow.operators.skew import HOT_KEY_ROWS_SETTING
from tierflow.session import build_session
from tierflow.sources.scratch import CHECKPOINT_SETTING

SPARK_CONF = {
    "spark.driver.memory": "4g",
    "spark.sql.shuffle.partitions": "8",
    "spark.ui.showConsoleProgress": "false",
    # This time zone has a DST transition within the data's date range, which must not affect any result.
    "spark.sql.session.timeZone": "America/New_York",
    # Tests run thousands of tiny jobs, for which the JVM's optimising compiler costs more than it gains.
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """Create a local SparkSession that retries failed tasks, as a cluster would."""
    dir_conf = {
        key: str(tmp_path_factory.mktemp("shared"))
        for key in (CHECKPOINT_SETTING, "spark.sql.warehouse.dir")
    }
    session = build_session("local[*,2]", SPARK_CONF | dir_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def frame(spark) -> Callable[[list[tuple], str], DataFrame]:
    """Return a factory that builds a DataFrame from rows and a schema."""
    return partial(small_frame, spark)


@pytest.fixture
def split_hot_keys(spark) -> Iterator[None]:
    """Disable the minimum row count for hot keys, so any key with a large share of the rows qualifies."""
    spark.conf.set(HOT_KEY_ROWS_SETTING, "0")
    yield
    spark.conf.unset(HOT_KEY_ROWS_SETTING)


@pytest.fixture
def setting(spark) -> Iterator[Callable[[str, object], None]]:
    """Yield a function that sets a Spark config value for the duration of the test."""
    overridden_keys = []

    def set_conf(key: str, value: object) -> None:
        overridden_keys.append(key)
        spark.conf.set(key, str(value))

    yield set_conf
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.fixture(scope="session")
def small_archive() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_archive() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_archive() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def rough_archive(small_archive, tmp_path_factory) -> str:
    return archives.create_dirty_archive(
        small_archive, tmp_path_factory.mktemp("rough")
    )


@pytest.fixture(scope="session")
def empty_archive(small_archive, tmp_path_factory) -> str:
    return archives.create_empty_archive(
        small_archive, tmp_path_factory.mktemp("empty")
    )
