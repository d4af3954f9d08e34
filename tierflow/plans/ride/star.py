"""Query and validate the gold star schema. Inputs are SCD2 history tables whose first column is the id."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierflow.frames import small_frame, union_by_name
from tierflow.functions.sql import literal
from tierflow.functions.times import OPEN_END
from tierflow.operators.asof import asof_join
from tierflow.operators.history import flag_history_errors
from tierflow.operators.running import estimate_sort_partitions
from tierflow.operators.skew import find_hot_keys
from tierflow.plans.ride.entities import CUSTOMERS, DRIVERS, VEHICLES

# Entities that a trip references by foreign key.
DIMENSIONS = (CUSTOMERS, DRIVERS, VEHICLES)


def with_dimension_keys(trips: DataFrame, dimensions: Sequence[DataFrame]) -> DataFrame:
    """Return each trip's current measures with each dimension's surrogate key (`scd_id`) as of the trip start.

    This lets reports use equi-joins to the dimensions. The key is null if no version was valid at that time.
    """
    join_keys = [dimension.columns[0] for dimension in dimensions]
    current_trips = trips.where(f"valid_to = {OPEN_END}")
    fact_df = current_trips.selectExpr(
        "trip_id",
        "trip_start_time",
        "trip_status",
        "distance_km",
        "fare_amount",
        *join_keys,
    )
    num_partitions = estimate_sort_partitions(current_trips, *dimensions)
    for key, dimension in zip(join_keys, dimensions):
        versions = dimension.selectExpr(key, "valid_from", "scd_id")
        fact_df = asof_join(
            fact_df,
            versions,
            key,
            "trip_start_time",
            "valid_from",
            find_hot_keys(current_trips, [key]),
            tasks=num_partitions,
        )
        fact_df = fact_df.selectExpr(
            f"* EXCEPT ({key}, nearest)",
            f"nearest.scd_id AS {key.removesuffix('_id')}_scd_id",
        )
    return fact_df


def build_scd2_integrity_report(
    spark: SparkSession, histories: Mapping[str, DataFrame | None]
) -> DataFrame:
    """Report version, open version and error counts and a `passed` flag per table, even if empty or missing."""
    schema = (
        "table_name string, id string, valid_from timestamp_ntz, valid_to timestamp_ntz"
    )
    version_dfs = [
        df.selectExpr(
            f"{literal(name)} AS table_name",
            f"string({df.columns[0]}) AS id",
            "valid_from",
            "valid_to",
        )
        for name, df in histories.items()
        if df is not None
    ]
    versions = union_by_name([small_frame(spark, [], schema), *version_dfs])
    # A snapshot adds at most one version per id, so there are no hot keys.
    flagged_df = flag_history_errors(
        versions,
        ["table_name", "id"],
        hot=None,
        tasks=estimate_sort_partitions(versions),
    )
    table_names_df = small_frame(
        spark, [(name,) for name in histories], "table_name string"
    )
    return (
        union_by_name([flagged_df.selectExpr("*", "true AS stored"), table_names_df])
        .groupBy("table_name")
        .agg(
            F.expr("count(stored) AS versions"),
            F.expr(f"count_if(valid_to = {OPEN_END}) AS open_versions"),
            F.expr("count_if(fault = 'overlap') AS overlapping"),
            F.expr("count_if(fault = 'gap') AS gaps"),
            F.expr("count_if(fault = 'never_reopened') AS never_reopened"),
            F.expr("count_if(fault = 'no_end') AS without_end"),
            F.expr("count(fault) = 0 AS passed"),
        )
    )
