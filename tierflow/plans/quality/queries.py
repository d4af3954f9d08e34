"""Run data quality checks on archived data. Every public function takes a SparkSession and the archive directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tierflow.frames import union_by_name
from tierflow.functions.sql import literal
from tierflow.operators.checks import (
    ForeignKeyCheck,
    Unique,
    count_nulls,
    count_orphans,
    find_duplicate_values,
)
from tierflow.plans.food.events import (
    ACTIONS,
    FEEDS,
    ORDERS,
    RESTAURANT_UPDATES,
    STATUSES,
    Feed,
)
from tierflow.plans.quality import arrivals, messages
from tierflow.plans.ride.entities import (
    CUSTOMERS,
    DRIVERS,
    ENTITIES,
    TRIPS,
    get_latest_records,
)
from tierflow.session import run_in_parallel
from tierflow.sources.archive import read_archived
from tierflow.sources.scratch import materialize
from tierflow.sources.warehouse import Warehouse

UNIQUE_KEYS = (
    Unique("orders", "order_id"),
    Unique("trips", "trip_id"),
    Unique("customers", "email"),
    Unique("drivers", "vehicle_id"),
)

FOREIGN_KEYS = (
    ForeignKeyCheck("trips", "customer_id", parent="customers"),
    ForeignKeyCheck("trips", "driver_id", parent="drivers"),
    ForeignKeyCheck("trips", "vehicle_id", parent="vehicles"),
    ForeignKeyCheck("payments", "trip_id", parent="trips"),
    ForeignKeyCheck("status", "order_id", parent="orders"),
    ForeignKeyCheck("actions", "order_id", parent="orders"),
    ForeignKeyCheck("orders", "restaurant_id", parent="restaurants"),
)


def repeated_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate values in columns that should be unique. Check results are logged."""
    tables = {
        "orders": _parsed(spark, data_dir, ORDERS, "order_id"),
        "trips": TRIPS.archived(spark, data_dir),
        "customers": get_latest_records(CUSTOMERS.archived(spark, data_dir), "email"),
        "drivers": get_latest_records(DRIVERS.archived(spark, data_dir), "vehicle_id"),
    }
    failures, _ = find_duplicate_values(tables, UNIQUE_KEYS)
    return failures


def null_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in every column of the six bronze ride tables."""
    return count_nulls(
        {
            entity.archived_as: entity.archived(spark, data_dir).drop("drop_no")
            for entity in ENTITIES
        }
    )


def orphan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows whose foreign key references a missing customer, driver, vehicle, trip, order or restaurant."""
    tables = {
        **{entity.name: entity.archived(spark, data_dir) for entity in ENTITIES},
        "orders": materialize(
            _parsed(spark, data_dir, ORDERS, "order_id", "restaurant_id"), "order-keys"
        ),
        "status": _parsed(spark, data_dir, STATUSES, "order_id"),
        "restaurants": _parsed(spark, data_dir, RESTAURANT_UPDATES, "restaurant_id"),
        "actions": _parsed(spark, data_dir, ACTIONS, "order_id"),
    }
    return count_orphans(tables, FOREIGN_KEYS)


def unknown_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return event codes outside the accepted values, with their message count and first publish time."""
    topics = _read_all_topics(spark, data_dir)
    return union_by_name(
        messages.find_unknown_codes(topics[feed.archived_as], feed.document)
        for feed in FEEDS
    )


def action_field_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer action fields that are missing, unexpected or out of range for the action type."""
    return messages.find_invalid_action_fields(ACTIONS.archived(spark, data_dir))


def wrong_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line totals, subtotals, taxes and grand totals in order messages that do not reconcile."""
    return messages.find_amount_mismatches(ORDERS.archived(spark, data_dir))


def message_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid messages to one table per topic, quarantine the rest, and return the quarantine table."""
    warehouse = Warehouse.in_scratch(spark, "food")
    topics = _read_all_topics(spark, data_dir)

    def process_feed(feed: Feed) -> DataFrame:
        valid_messages, invalid_messages = messages.split_valid_invalid(
            topics[feed.archived_as], feed.document
        )
        warehouse.replace_table("silver", f"usable_{feed.archived_as}", valid_messages)
        return invalid_messages.selectExpr(
            f"{literal(feed.archived_as)} AS table_name", "*"
        )

    invalid_messages = union_by_name(run_in_parallel(spark, process_feed, FEEDS))
    return warehouse.replace_table(
        "silver", "message_quarantine", invalid_messages
    ).read()


def message_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize late and out-of-order events for each topic."""
    return arrivals.summarize_lateness(_read_all_topics(spark, data_dir))


def message_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily counts of events published more than once, with the maximum retry delay."""
    return arrivals.summarize_retries(_read_all_topics(spark, data_dir))


def topic_silences(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Return each topic's message gaps longer than an hour, flagging those still open at `as_of`."""
    return arrivals.find_message_gaps(_read_all_topics(spark, data_dir), as_of=as_of)


def _parsed(spark: SparkSession, data_dir: str, feed: Feed, *fields: str) -> DataFrame:
    return feed.document.parse(feed.archived(spark, data_dir), fields)


def _read_all_topics(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {feed.archived_as: feed.archived(spark, data_dir) for feed in FEEDS}
