"""Driver reports, built from the latest record per id in the bronze tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierflow.operators.intervals import (
    group_by_session,
    preaggregate_intervals,
    find_overlapping_pairs,
    with_incremental_duration,
)
from tierflow.operators.ranking import with_rows_below
from tierflow.operators.skew import HotKeyPredicate, find_hot_keys
from tierflow.plans.ride.entities import get_latest_records
from tierflow.plans.ride.trips import IS_COMPLETED, get_completed_trips
from tierflow.sources.scratch import materialize

SHIFT_BREAK_MINUTES = 60


def build_driver_scorecard(drivers_df: DataFrame, trips_df: DataFrame) -> DataFrame:
    """Return each driver's trips, cancellations and revenue, ranked within their city by completed trips."""
    totals_df = (
        get_latest_records(
            trips_df, "driver_id", "trip_start_time", "fare_amount", "trip_status"
        )
        .groupBy("driver_id")
        .agg(
            F.expr("count(*) AS trips"),
            F.expr(f"count_if({IS_COMPLETED}) AS completed"),
            F.expr("count_if(trip_status = 'Cancelled') AS cancelled"),
            F.expr(f"sum(fare_amount) FILTER (WHERE {IS_COMPLETED}) AS revenue"),
            F.expr(
                f"count(DISTINCT if({IS_COMPLETED}, date(trip_start_time), NULL)) AS active_days"
            ),
        )
    )
    scorecards_df = (
        get_latest_records(drivers_df, "city", "driver_rating")
        .join(totals_df, "driver_id", "left")
        .fillna(0, ["trips", "completed", "cancelled", "revenue", "active_days"])
        .selectExpr(
            "*", "try_divide(cancelled, trips) AS cancel_rate", "-completed AS standing"
        )
    )
    ranked_df = with_rows_below(
        materialize(scorecards_df, "scorecards"), ["city"], "standing"
    )
    return ranked_df.selectExpr(
        "* EXCEPT (standing, rows_below)", "int(rows_below + 1) AS city_rank"
    )


def sessionize_shifts(
    trips_df: DataFrame, break_minutes: int = SHIFT_BREAK_MINUTES
) -> DataFrame:
    """Group each driver's completed trips into shifts. `busy_seconds` counts overlapping time once."""
    intervals_df = with_incremental_duration(
        _get_trip_intervals(trips_df, "fare_amount"),
        "driver_id",
        _find_hot_drivers(trips_df),
    )
    trip_metrics_df = intervals_df.selectExpr("* EXCEPT (id)", "1L AS trips")
    sessions_df = group_by_session(
        preaggregate_intervals(trip_metrics_df, "driver_id", break_minutes),
        "driver_id",
        break_minutes,
    ).agg(
        F.expr("min(starts) AS shift_start"),
        F.expr("max(ends) AS shift_end"),
        F.expr("sum(trips) AS trips"),
        F.expr("sum(added_microseconds) / 1e6 AS busy_seconds"),
        F.expr("coalesce(sum(fare_amount), 0) AS revenue"),
    )
    return sessions_df.drop("session_window")


def find_overlapping_trips(trips_df: DataFrame) -> DataFrame:
    """Return pairs of completed trips by the same driver that overlap in time."""
    pairs_df = find_overlapping_pairs(
        _get_trip_intervals(trips_df), "driver_id", _find_hot_drivers(trips_df)
    )
    return pairs_df.toDF("driver_id", "trip_id", "other_trip_id", "overlap_seconds")


def _get_trip_intervals(trips_df: DataFrame, *columns: str) -> DataFrame:
    return (
        get_completed_trips(
            trips_df, "driver_id", "trip_start_time", "trip_end_time", *columns
        )
        .selectExpr(
            "driver_id",
            "trip_id AS id",
            "trip_start_time AS starts",
            "trip_end_time AS ends",
            *columns,
        )
        .where("driver_id IS NOT NULL AND ends > starts")
    )


def _find_hot_drivers(trips_df: DataFrame) -> HotKeyPredicate:
    return find_hot_keys(trips_df.where("driver_id IS NOT NULL"), ["driver_id"])
