"""Replay the ride job's silver and gold steps over archived bronze tables, one data drop at a time.

Every public function takes a session and the archive directory, builds its tables in a new scratch warehouse,
and returns their contents after the last drop. Each run's `drop_no` filter is pushed down to the scan, so it
skips the other drops if the table was written in arrival order.
"""

from collections.abc import Sequence
from datetime import timedelta
from functools import partial
from operator import call

from pyspark.sql import DataFrame, SparkSession

from tierflow.frames import union_by_name
from tierflow.operators.stored import upsert
from tierflow.plans.ride import star
from tierflow.plans.ride.deletions import REQUEST_SCHEMA, CustomerDeletionJob
from tierflow.plans.ride.entities import (
    CUSTOMERS,
    DRIVERS,
    ENTITIES,
    LOCATIONS,
    PAYMENTS,
    TRIPS,
    UPDATED_AT,
    VEHICLES,
    Entity,
)
from tierflow.plans.ride.erasure import ERASABLE_ENTITIES, CustomerErasureJob
from tierflow.plans.ride.layers import refresh_gold, refresh_silver
from tierflow.plans.ride.withdrawal import roll_back_drop
from tierflow.session import run_in_parallel
from tierflow.sources.archive import read_archived
from tierflow.sources.scratch import create_scratch_folder
from tierflow.sources.streamed import DROP_NO, DropTable
from tierflow.sources.warehouse import Warehouse, read_stored
from tierflow.streaming.replay import Instalments

TRIP_LOOKBACK = timedelta(days=3)


def silver_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each customer, with a full name and a digits-only phone number."""
    return _replay(spark, data_dir, CUSTOMERS, "silver")


def silver_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each driver, with a full name and a digits-only phone number."""
    return _replay(spark, data_dir, DRIVERS, "silver")


def silver_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each location."""
    return _replay(spark, data_dir, LOCATIONS, "silver")


def silver_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each payment, classified as online or offline."""
    return _replay(spark, data_dir, PAYMENTS, "silver")


def silver_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each vehicle."""
    return _replay(spark, data_dir, VEHICLES, "silver")


def silver_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each trip among those newer than the high-water mark on arrival."""
    return _replay(spark, data_dir, TRIPS, "silver")


def silver_trips_with_lookback(
    spark: SparkSession, data_dir: str, lookback: timedelta = TRIP_LOOKBACK
) -> DataFrame:
    """Like `silver_trips`, but also accept late records up to `lookback` behind the high-water mark."""
    return _replay(spark, data_dir, TRIPS, "silver", lookback)


def dim_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD2 customer history, built from a snapshot of silver after each drop."""
    return _replay(spark, data_dir, CUSTOMERS, "gold")


def dim_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD2 driver history, built from a snapshot of silver after each drop."""
    return _replay(spark, data_dir, DRIVERS, "gold")


def dim_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD2 location history, built from a snapshot of silver after each drop."""
    return _replay(spark, data_dir, LOCATIONS, "gold")


def dim_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD2 payment history, built from a snapshot of silver after each drop."""
    return _replay(spark, data_dir, PAYMENTS, "gold")


def dim_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD2 vehicle history, built from a snapshot of silver after each drop."""
    return _replay(spark, data_dir, VEHICLES, "gold")


def fact_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD2 trip history, built from snapshots of the incrementally loaded silver table."""
    return _replay(spark, data_dir, TRIPS, "gold")


def star_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current gold trips with the customer, driver and vehicle `scd_id` as of each trip's start.

    If `data_dir` is a warehouse or its gold directory rather than an archive, read the stored tables.
    """
    histories = _load_history_tables(spark, data_dir, [TRIPS, *star.DIMENSIONS])
    if missing := [name for name, df in histories.items() if df is None]:
        raise FileNotFoundError(f"{data_dir} lacks the gold tables {missing}")
    trips, *dimensions = histories.values()
    return star.with_dimension_keys(trips, dimensions)


def history_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the SCD2 history of every id in the six gold tables for gaps and overlaps.

    If `data_dir` is a warehouse or its gold directory rather than an archive, validate the stored tables.
    """
    return star.build_scd2_integrity_report(
        spark, _load_history_tables(spark, data_dir, ENTITIES)
    )


def payments_by_trip_and_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each drop and return the latest payment per trip and method. Keys containing a null never match."""
    table = Warehouse.in_scratch(spark, "ride").table(
        "silver", "payments_by_trip_and_method"
    )
    bronze = PAYMENTS.archived(spark, data_dir)
    for drop_no in _list_drops(bronze):
        upsert(
            table,
            bronze.where(f"{DROP_NO} = {drop_no}"),
            ["trip_id", "payment_method"],
            UPDATED_AT,
        )
    return table.read()


def customers_with_deletions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer history where a deletion request closes the current version and blocks late records."""
    records = CUSTOMERS.archived(spark, data_dir)
    requests = read_archived(spark, data_dir, "ride_erasure_requests", REQUEST_SCHEMA)
    deletion_job = CustomerDeletionJob(Warehouse.in_scratch(spark, "ride"))
    for drop_no in _list_drops(records.select(DROP_NO).union(requests.select(DROP_NO))):
        deletion_job.apply(
            records.where(f"{DROP_NO} = {drop_no}"),
            requests.where(f"{DROP_NO} = {drop_no}"),
            drop_no,
        )
    return deletion_job.history().select(
        "customer_id", "email", "city", "valid_from", "valid_to", "closed_by"
    )


def erasure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per run and layer, the rows from which a customer's personal data was erased on request."""
    records = {
        entity.name: entity.archived(spark, data_dir) for entity in ERASABLE_ENTITIES
    }
    requests = read_archived(spark, data_dir, "ride_erasure_requests", REQUEST_SCHEMA)
    erasure_job = CustomerErasureJob(Warehouse.in_scratch(spark, "ride"))
    for drop_no in _list_drops(
        union_by_name(df.select(DROP_NO) for df in (*records.values(), requests))
    ):
        drop_filter = f"{DROP_NO} = {drop_no}"
        erasure_job.apply(
            {name: df.where(drop_filter) for name, df in records.items()},
            requests.where(drop_filter),
            drop_no,
        )
    return erasure_job.report()


def withdrawn_drop(spark: SparkSession, data_dir: str, drop_no: int = 2) -> DataFrame:
    """Load all drops, roll back `drop_no`, and return the gold versions that were removed, added or changed."""
    warehouse = Warehouse.in_scratch(spark, "ride")
    inbox_dir = create_scratch_folder(spark, "inboxes").path

    def load_entity(entity: Entity) -> None:
        records = entity.archived(spark, data_dir)
        bronze = DropTable(spark, warehouse.path_of("bronze", entity.name))
        silver = warehouse.table("silver", entity.name)
        gold = warehouse.table("gold", entity.history_table)
        for current_drop_no in _list_drops(records):
            drop_df = records.where(f"{DROP_NO} = {current_drop_no}").drop(DROP_NO)
            batches = Instalments([drop_df], drop_df.count())
            bronze.append(
                batches.arrive(0, f"{inbox_dir}/{entity.name}"),
                f"{inbox_dir}/{entity.name}-read",
                current_drop_no - 1,
            )
            refresh_silver(silver, entity, bronze.read(), bronze.last_drop)
            refresh_gold(gold, entity, silver)

    run_in_parallel(spark, load_entity, ENTITIES)
    return roll_back_drop(warehouse, drop_no)


def _list_drops(bronze: DataFrame) -> list[int]:
    """Return the sorted drop numbers. An empty table counts as one empty drop, so its output tables are created."""
    return sorted(bronze.selectExpr(f"collect_set({DROP_NO})").first()[0]) or [1]


def _load_history_tables(
    spark: SparkSession, data_dir: str, entities: Sequence[Entity]
) -> dict[str, DataFrame | None]:
    """Return the gold tables by name, reading them from `data_dir` if any exist and replaying it otherwise."""
    table_names = [entity.history_table for entity in entities]
    for folder in (data_dir, f"{data_dir}/gold"):
        stored_tables = {
            name: read_stored(spark, f"{folder}/{name}") for name in table_names
        }
        if any(df is not None for df in stored_tables.values()):
            return stored_tables
    return dict(
        zip(
            table_names,
            run_in_parallel(
                spark, lambda entity: _replay(spark, data_dir, entity, "gold"), entities
            ),
        )
    )


def _replay(
    spark: SparkSession,
    data_dir: str,
    entity: Entity,
    layer: str,
    lookback: timedelta = timedelta(0),
) -> DataFrame:
    warehouse = Warehouse.in_scratch(spark, "ride")
    bronze = entity.archived(spark, data_dir)
    silver = warehouse.table("silver", entity.name)
    gold = warehouse.table("gold", entity.history_table)
    for drop_no in _list_drops(bronze):
        steps = [partial(refresh_silver, silver, entity, bronze, drop_no, lookback)]
        if layer == "gold" and silver.exists:
            # An open table is pinned to its version, so the previous drop's snapshot can run while this drop is merged.
            steps.append(
                partial(
                    refresh_gold, gold, entity, warehouse.table("silver", entity.name)
                )
            )
        run_in_parallel(spark, call, steps)
    if layer == "silver":
        return silver.read()
    refresh_gold(gold, entity, silver)
    return gold.read()
