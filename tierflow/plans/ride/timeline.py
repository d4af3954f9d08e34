"""History and point-in-time queries over all record versions in bronze, including late-arriving ones."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierflow.functions.sql import array_of, literal, timestamp_ntz_literal, struct_of
from tierflow.functions.times import microseconds_between
from tierflow.operators.asof import asof_join
from tierflow.operators.dedup import latest_per_key
from tierflow.operators.history import with_version_metadata
from tierflow.operators.running import previous_row, with_running_aggregates
from tierflow.operators.skew import (
    repartition_unless_skewed,
    find_hot_keys,
    find_hot_keys_by_column,
)
from tierflow.plans.ride.entities import (
    RECENCY_COLUMNS,
    UPDATED_AT,
    select_in_recency_order,
    clean_person,
    get_latest_records,
    get_record_versions,
)

TRACKED_ATTRIBUTES = ("email", "city", "full_name", "cleaned_phone_number")

_MICROSECONDS_PER_WEEK = 7 * 24 * 3600 * 1_000_000


def build_driver_history(drivers: DataFrame) -> DataFrame:
    """Build the complete SCD2 driver history, including versions that fell between two snapshots."""
    keys = ["driver_id"]
    hot_keys = find_hot_keys(drivers, keys)
    versions = get_record_versions(
        repartition_unless_skewed(drivers, keys, hot_keys),
        "vehicle_id",
        "driver_rating",
        "city",
    )
    return with_version_metadata(versions, keys, hot_keys)


def build_customer_change_log(customers: DataFrame) -> DataFrame:
    """Build an audit trail with one row per tracked attribute that differs from the customer's previous version."""
    keys = ["customer_id"]
    hot_keys = find_hot_keys(customers, keys)
    partitioned_df = repartition_unless_skewed(customers, keys, hot_keys)
    versions = clean_person(
        get_record_versions(
            partitioned_df, "first_name", "last_name", "email", "phone_number", "city"
        )
    )
    lag_aggregates = {"before": previous_row("valid_from", *TRACKED_ATTRIBUTES)}
    change_structs = [
        struct_of(attribute=literal(name), old_value=f"before.{name}", new_value=name)
        for name in TRACKED_ATTRIBUTES
    ]
    return (
        with_running_aggregates(
            versions, keys, ["valid_from"], lag_aggregates, hot_keys
        )
        .where("before IS NOT NULL")
        .selectExpr(
            "customer_id",
            "valid_from AS changed_at",
            f"inline({array_of(change_structs)})",
        )
        .where("old_value IS DISTINCT FROM new_value")
    )


def join_dimensions_as_of_start(
    trips: DataFrame, customers: DataFrame, drivers: DataFrame, vehicles: DataFrame
) -> DataFrame:
    """Enrich each trip with the customer city, driver rating and vehicle type as of its start time."""
    joined_df = get_latest_records(
        trips,
        "driver_id",
        "customer_id",
        "vehicle_id",
        "trip_start_time",
        "fare_amount",
    )
    hot_keys_by_column = find_hot_keys_by_column(
        [trips, customers, drivers, vehicles],
        ["customer_id", "driver_id", "vehicle_id"],
    )
    for name, records, attribute, alias in (
        ("customer", customers, "city", "customer_city"),
        ("driver", drivers, "driver_rating", "driver_rating"),
        ("vehicle", vehicles, "vehicle_type", "vehicle_type"),
    ):
        join_key = f"{name}_id"
        hot_keys = hot_keys_by_column[f"{name}_id"]
        joined_df = asof_join(
            joined_df,
            select_in_recency_order(records, attribute),
            join_key,
            "trip_start_time",
            UPDATED_AT,
            hot_keys,
        ).selectExpr(
            f"* EXCEPT ({join_key}, nearest)",
            f"nearest.{attribute} AS {alias}",
            f"nearest.{UPDATED_AT} AS {name}_valid_from",
        )
    return joined_df


def summarize_fleet_by_week(
    drivers: DataFrame, vehicles: DataFrame, start_date: date, weeks: int
) -> DataFrame:
    """Summarize drivers, vehicles and mean rating per vehicle type at midnight on `start_date` and weekly after."""
    vehicle_stats = (
        _build_weekly_snapshots(
            drivers, start_date, weeks, "vehicle_id", "driver_rating"
        )
        .groupBy("vehicle_id", "week_no")
        .agg(
            F.expr("count(*) AS drivers"),
            F.expr("sum(driver_rating) AS stars"),
            F.expr("count(driver_rating) AS rated"),
        )
    )
    return (
        vehicle_stats.join(
            _build_weekly_snapshots(vehicles, start_date, weeks, "vehicle_type"),
            ["vehicle_id", "week_no"],
            "left",
        )
        .groupBy(
            F.expr(
                f"{timestamp_ntz_literal(start_date)} + make_dt_interval(7 * week_no) AS as_of"
            ),
            "vehicle_type",
        )
        .agg(
            F.expr("sum(drivers) AS drivers"),
            F.expr("count(vehicle_id) AS vehicles"),
            F.expr("try_divide(sum(stars), sum(rated)) AS avg_rating"),
        )
    )


def _build_weekly_snapshots(
    records: DataFrame, start_date: date, weeks: int, *columns: str
) -> DataFrame:
    """Return one row per id and zero-based `week_no`. Only an id's latest record before each week is shuffled."""
    key = records.columns[0]
    elapsed_micros = f"greatest(0, {microseconds_between(timestamp_ntz_literal(start_date), UPDATED_AT)})"
    first_week_expr = f"int(({elapsed_micros} + {_MICROSECONDS_PER_WEEK - 1}) DIV {_MICROSECONDS_PER_WEEK}) AS first_week"
    records_with_week = (
        select_in_recency_order(records, *columns)
        .where(f"{UPDATED_AT} IS NOT NULL")
        .selectExpr("*", first_week_expr)
    )
    return (
        latest_per_key(
            records_with_week.where(f"first_week < {weeks}"),
            [key, "first_week"],
            RECENCY_COLUMNS,
        )
        .selectExpr(
            "*",
            f"lead(first_week, 1, {weeks}) OVER (PARTITION BY {key} ORDER BY first_week) AS next_week",
        )
        .selectExpr(
            key, *columns, "explode(sequence(first_week, next_week - 1)) AS week_no"
        )
    )
