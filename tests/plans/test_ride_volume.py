"""Tests for the volume of data the ride job moves when applying a few changes to a large table."""

import re

import pytest

from tests.archives import at
from tests.comparing import assert_rows, get_physical_plan
from tierflow.functions.times import OPEN_END
from tierflow.plans.ride import replays, star
from tierflow.plans.ride.entities import ENTITIES, TRIPS
from tierflow.session import get_parallelism
from tierflow.sources import tables


@pytest.fixture(autouse=True)
def any_rows_fill_a_file(monkeypatch):
    monkeypatch.setattr(tables, "_LEAST_ROWS_PER_FILE", 1)


@pytest.fixture
def archive(bronze, tmp_path):
    """Write an archive with 100 records per entity and a second batch that corrects one trip's fare."""
    for entity in ENTITIES:
        rows = [(key, key, at(9), 1.0, at(0), 1) for key in range(100)]
        rows += [(7, 7, at(9), 2.0, at(1), 2)] if entity is TRIPS else []
        entity_df = bronze(
            entity,
            f"{entity.key} driver_id trip_start_time fare_amount changed drop_no",
            rows,
        )
        entity_df.coalesce(1).write.parquet(f"{tmp_path}/{entity.archived_as}.parquet")
    return str(tmp_path)


def test_scd2_history_build_does_not_shuffle_unchanged_versions(
    spark, archive, rows_shuffled
):
    report_df = replays.history_chains(spark, archive).select(
        "versions", "open_versions", "passed"
    )
    assert_rows(report_df, [(101, 100, True), *[(100, 100, True)] * 5])
    assert sum(rows_shuffled) == 3


def test_star_schema_build_does_not_shuffle_unchanged_versions(
    spark, archive, rows_shuffled
):
    trips_df = (
        replays.star_trips(spark, archive)
        .where("driver_scd_id IS NOT NULL")
        .select("trip_id", "fare_amount")
    )
    assert_rows(trips_df, [(key, 2.0 if key == 7 else 1.0) for key in range(100)])
    assert sum(rows_shuffled) == 3


def get_shuffle_partition_counts(key_col, df):
    """Return the partition count of each shuffle on `key_col` in the physical plan."""
    return [
        int(count)
        for count in re.findall(
            rf"hashpartitioning\([^)]*\b{key_col}#[^)]*, (\d+)\)", get_physical_plan(df)
        )
    ]


def open_versions(spark, num_rows, key_col, *columns):
    validity_exprs = (
        "TIMESTAMP_NTZ '2025-01-01' AS valid_from",
        f"{OPEN_END} AS valid_to",
    )
    return spark.range(num_rows).selectExpr(
        f"id AS {key_col}", *columns, *validity_exprs
    )


def test_scd2_report_shuffle_partitions_scale_with_version_count(spark):
    for num_partitions in (2 * get_parallelism(spark), 4 * get_parallelism(spark)):
        report_df = star.build_scd2_integrity_report(
            spark,
            {
                name: open_versions(spark, num_partitions * 125_000, "id")
                for name in "ab"
            },
        )
        assert get_shuffle_partition_counts("id", report_df) == [num_partitions]


def test_scd2_integrity_holds_across_many_sort_partitions(spark, archive, monkeypatch):
    monkeypatch.setattr("tierflow.operators.running._ROWS_PER_SORT", 10)
    report_df = replays.history_chains(spark, archive).select(
        "versions", "open_versions", "passed"
    )
    assert_rows(report_df, [(101, 100, True), *[(100, 100, True)] * 5])


def make_skewed_trips_and_drivers(spark, num_trips):
    """Return `num_trips` trips joined to a ten-driver dimension, with every other trip assigned to driver 0."""
    measures = "'Completed' AS trip_status", "1D AS distance_km", "1D AS fare_amount"
    start_expr = "TIMESTAMP_NTZ '2025-02-01' AS trip_start_time"
    driver_expr = "id % 2 * (id % 10) AS driver_id"
    trips_df = open_versions(
        spark, num_trips, "trip_id", start_expr, driver_expr, *measures
    )
    return star.with_dimension_keys(
        trips_df, [open_versions(spark, 10, "driver_id", "string(id) AS scd_id")]
    )


def test_dimension_lookup_shuffle_partitions_scale_with_trip_count(spark):
    for num_partitions in (2 * get_parallelism(spark), 4 * get_parallelism(spark)):
        assert get_shuffle_partition_counts(
            "driver_id",
            make_skewed_trips_and_drivers(spark, num_partitions * 250_000 - 10),
        ) == [num_partitions]


@pytest.mark.parametrize("most_copies", [0, 1_000_000])
def test_skewed_trips_match_driver_version_across_many_sort_partitions(
    spark, monkeypatch, split_hot_keys, most_copies
):
    monkeypatch.setattr("tierflow.operators.running._ROWS_PER_SORT", 10)
    monkeypatch.setattr("tierflow.operators.asof.MAX_COPIED_VERSIONS", most_copies)
    joined_df = make_skewed_trips_and_drivers(spark, 400).select(
        "trip_id", "driver_scd_id"
    )
    assert_rows(joined_df, [(key, str(key % 2 * (key % 10))) for key in range(400)])
