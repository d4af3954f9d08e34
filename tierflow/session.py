"""Utilities for creating a Spark session and sharing it between pipeline steps."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_STEPS = 8

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    # Recording the Python call site of every column expression makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A single job run compiles more stages than the default cache size of 100, and the next run reuses them.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_OPEN_FILES_PER_TASK = 32

_settings_lock = Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session for the jobs. Results do not depend on its settings, so any other session also works."""
    builder = SparkSession.builder.appName("tierflow").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks the session uses for a large stage."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def run_in_parallel(
    spark: SparkSession, step: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run `step` on the items concurrently, so that small tables do not leave the cluster idle.

    Results preserve the order of `items`. If a step fails, the others finish before its error is raised.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_STEPS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step), item) for item in items
        ]
    return [future.result() for future in futures]


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings. A stream started inside the block keeps its own copy of them."""
    with _settings_lock:
        original_settings = {name: spark.conf.get(name, None) for name in settings}
        try:
            for name, value in settings.items():
                spark.conf.set(name, value)
            yield
        finally:
            for name, value in original_settings.items():
                if value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value)


def allow_unsorted_writes(spark: SparkSession) -> None:
    """Enable concurrent output file writers to avoid sorting rows by partition, which spills in large tasks.

    An existing session value is preserved. The setting is never reverted, because that would fail a write that another
    thread has just planned without a sort.
    """
    if spark.conf.get(OPEN_FILES_SETTING, None) is None:
        spark.conf.set(OPEN_FILES_SETTING, str(_OPEN_FILES_PER_TASK))
