"""Entry points for the ride reports. Every public function takes a SparkSession and an archive directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tierflow.operators.dedup import latest_per_key
from tierflow.plans.ride import (
    audits,
    drivers,
    identity,
    payments,
    sketches,
    star,
    timeline,
    trips,
)
from tierflow.plans.ride.entities import (
    CUSTOMERS,
    DRIVERS,
    ENTITIES,
    LOCATIONS,
    PAYMENTS,
    RECENCY_COLUMNS,
    TRIPS,
    VEHICLES,
    Entity,
)
from tierflow.sources.warehouse import Warehouse

TRIP_JOIN_KEYS = ("customer_id", "driver_id", "vehicle_id", "start_location")


def last_trip_per_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest trip record per customer and driver pair, treating null as a regular value in both keys."""
    return latest_per_key(
        TRIPS.archived(spark, data_dir), ["customer_id", "driver_id"], RECENCY_COLUMNS
    ).drop("drop_no")


def upsert_run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ids inserted, updated, rewritten or rejected in each drop, per upserted entity."""
    upserted_entities = [entity for entity in ENTITIES if entity is not TRIPS]
    return audits.audit_upsert_runs(
        {entity.name: entity.archived(spark, data_dir) for entity in upserted_entities}
    )


def trips_missed_by_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trips that the incremental load skips or leaves stale because their records arrived late."""
    return audits.find_trips_missed_by_watermark(TRIPS.archived(spark, data_dir))


def late_arriving_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers, drivers and vehicles that trips referenced before any dimension record arrived."""
    dimension_dfs = {
        entity.name: entity.archived(spark, data_dir) for entity in star.DIMENSIONS
    }
    return audits.find_late_arriving_dimensions(
        TRIPS.archived(spark, data_dir), dimension_dfs
    )


def driver_history_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the driver history table from all record versions in bronze."""
    history_table = Warehouse.in_scratch(spark, "ride").table("gold", "driver_history")
    history_table.replace(
        timeline.build_driver_history(DRIVERS.archived(spark, data_dir))
    )
    return history_table.read()


def customer_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer attribute change with its timestamp, old value and new value."""
    return timeline.build_customer_change_log(CUSTOMERS.archived(spark, data_dir))


def fleet_as_of(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2025, 3, 3),
    weeks: int = 9,
) -> DataFrame:
    """Summarize the fleet by vehicle type as of the start of each week, for `weeks` weeks from `first_day`."""
    return timeline.summarize_fleet_by_week(
        *_bronze(spark, data_dir, DRIVERS, VEHICLES), first_day, weeks
    )


def trips_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each trip to the customer, driver and vehicle versions valid at its start time."""
    return timeline.join_dimensions_as_of_start(
        *_bronze(spark, data_dir, TRIPS, CUSTOMERS, DRIVERS, VEHICLES)
    )


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up completed trips, riders and fares from start city to the grand total."""
    return trips.compute_revenue_rollup(*_bronze(spark, data_dir, TRIPS, LOCATIONS))


def top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most frequent destinations per start location, with trip share and median fare."""
    return trips.find_top_routes(TRIPS.archived(spark, data_dir))


def rider_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly retention rates for rider cohorts, grouped by the week of their first ride."""
    return trips.compute_cohort_retention(TRIPS.archived(spark, data_dir))


def location_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run PageRank on the observed trips to estimate the long-run distribution of vehicles across locations."""
    return trips.compute_location_page_rank(TRIPS.archived(spark, data_dir))


def driver_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each driver's trips, cancellations, revenue and rank within their city."""
    return drivers.build_driver_scorecard(*_bronze(spark, data_dir, DRIVERS, TRIPS))


def driver_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize trips into driver shifts, split on gaps of over an hour, with the time spent on trips in each."""
    return drivers.sessionize_shifts(TRIPS.archived(spark, data_dir))


def overlapping_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of trips by the same driver that overlap in time."""
    return drivers.find_overlapping_trips(TRIPS.archived(spark, data_dir))


def payment_outcomes_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize daily payments by outcome: online (successful, failed or pending) or offline."""
    return payments.summarize_daily_outcomes(PAYMENTS.archived(spark, data_dir))


def payment_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each payment status transition and summarize the time spent in the previous status."""
    return payments.summarize_status_transitions(PAYMENTS.archived(spark, data_dir))


def trip_payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each trip as settled, unpaid, underpaid, overpaid, missing a fare or found only in payments."""
    return payments.reconcile_payments(*_bronze(spark, data_dir, TRIPS, PAYMENTS))


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each customer to a group of accounts linked transitively by shared emails or phones."""
    return identity.resolve_identities(CUSTOMERS.archived(spark, data_dir))


def active_riders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily rider sketches and use them to estimate daily and seven-day active riders."""
    sketch_table = Warehouse.in_scratch(spark, "ride").table(
        "gold", "daily_rider_sketches"
    )
    sketch_table.replace(
        sketches.build_daily_rider_sketches(TRIPS.archived(spark, data_dir))
    )
    return sketches.estimate_active_riders(sketch_table.read())


def dominant_trip_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the heavy hitters of each trip join key: values that account for about 1% or more of the rows."""
    return sketches.find_frequent_values(
        TRIPS.archived(spark, data_dir), TRIP_JOIN_KEYS
    )


def _bronze(spark: SparkSession, data_dir: str, *entities: Entity) -> list[DataFrame]:
    return [entity.archived(spark, data_dir) for entity in entities]
