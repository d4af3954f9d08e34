"""Audits of how the silver loads handle each drop, computed from bronze in one pass without running the loads."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierflow.frames import union_by_name
from tierflow.functions.sql import literal, timestamp_ntz_literal
from tierflow.operators.merge import MIN_TIMESTAMP
from tierflow.plans.ride.entities import UPDATED_AT
from tierflow.sources.scratch import materialize_lookup


def audit_upsert_runs(bronze_dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Count the ids that an upsert inserts, updates, rewrites (same timestamp) or rejects, per entity and drop.

    An id's stored timestamp is the maximum over its previous drops. If its first timestamp was null, it
    stays null permanently, because no value compares greater than null.
    """
    records_df = union_by_name(
        df.selectExpr(
            f"{literal(entity)} AS entity",
            f"{df.columns[0]} AS id",
            "drop_no",
            UPDATED_AT,
        )
        for entity, df in bronze_dfs.items()
    )
    prior_drops_window = "OVER (PARTITION BY entity, id ORDER BY drop_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return (
        records_df.groupBy("entity", "id", "drop_no")
        .agg(F.expr("count(*) AS copies"), F.expr(f"max({UPDATED_AT}) AS incoming"))
        .selectExpr(
            "*",
            f"count(*) {prior_drops_window} = 0 AS unseen",
            f"if(first(incoming) {prior_drops_window} IS NULL, NULL, max(incoming) {prior_drops_window}) AS stored",
        )
        .groupBy("entity", "drop_no")
        .agg(
            F.expr("sum(copies) AS rows_in"),
            F.expr("count_if(unseen) AS inserted"),
            F.expr("count_if(incoming > stored) AS updated"),
            F.expr("count_if(incoming = stored) AS rewritten"),
            F.expr(
                "count_if(NOT unseen AND (incoming >= stored) IS NOT TRUE) AS rejected"
            ),
        )
        .selectExpr(
            "*",
            "sum(inserted) OVER (PARTITION BY entity ORDER BY drop_no) AS rows_after",
        )
    )


def find_trips_missed_by_watermark(trips_df: DataFrame) -> DataFrame:
    """Return the trips that an incremental load without lookback skips (`missing`) or leaves outdated (`stale`)."""
    return (
        trips_df.join(
            materialize_lookup(compute_high_water_marks(trips_df), "marks"), "drop_no"
        )
        .selectExpr("*", f"mark IS NULL OR {UPDATED_AT} > mark AS loaded")
        .groupBy("trip_id")
        .agg(
            F.expr("if(count_if(loaded) = 0, 'missing', 'stale') AS reason"),
            F.expr(f"max({UPDATED_AT}) FILTER (WHERE loaded) AS loaded_timestamp"),
            F.expr(f"max({UPDATED_AT}) AS newest_timestamp"),
        )
        .where(
            "reason = 'missing' OR loaded_timestamp IS DISTINCT FROM newest_timestamp"
        )
    )


def find_late_arriving_dimensions(
    trips_df: DataFrame, dimension_dfs: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the dimension ids whose first record arrived in a later drop than a trip referencing them, or never.

    `early_records` counts the trip records that had no matching dimension row at load time.
    """
    occurrence_dfs = []
    for name, dimension_df in dimension_dfs.items():
        common_exprs = (
            f"{literal(name)} AS dimension",
            f"{dimension_df.columns[0]} AS id",
            "drop_no",
        )
        occurrence_dfs += [
            trips_df.selectExpr(*common_exprs, "true AS is_trip"),
            dimension_df.selectExpr(*common_exprs, "false AS is_trip"),
        ]
    return (
        union_by_name(occurrence_dfs)
        .where("id IS NOT NULL")
        .groupBy("dimension", "id", "drop_no")
        .agg(
            F.expr("count_if(is_trip) AS trip_records"),
            F.expr("any(NOT is_trip) AS delivered"),
        )
        .selectExpr(
            "*",
            "min(if(delivered, drop_no, NULL)) OVER (PARTITION BY dimension, id) AS delivered_in",
        )
        .where("delivered_in IS NULL OR drop_no < delivered_in")
        .groupBy("dimension", "id")
        .agg(
            F.expr("min(drop_no) AS needed_in"),
            F.expr("min(delivered_in) AS delivered_in"),
            F.expr("sum(trip_records) AS early_records"),
        )
    )


def compute_high_water_marks(trips_df: DataFrame) -> DataFrame:
    """Return the high-water `mark` in effect before each drop; null for the first drop, which is loaded in full."""
    prior_drops_window = (
        "OVER (ORDER BY drop_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    initial_mark_expr = f"first(coalesce(latest, {timestamp_ntz_literal(MIN_TIMESTAMP)})) {prior_drops_window}"
    latest_per_drop_df = trips_df.groupBy("drop_no").agg(
        F.expr(f"max({UPDATED_AT}) AS latest")
    )
    return latest_per_drop_df.selectExpr(
        "drop_no",
        f"greatest({initial_mark_expr}, max(latest) {prior_drops_window}) AS mark",
    )
