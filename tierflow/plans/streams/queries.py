"""Replay archived data through the streaming jobs in several batches, restarting the job after each one.

Every public function takes a Spark session and the archive directory, and returns the job's output table.
"""

from pyspark.sql import DataFrame, SparkSession

from tierflow.plans.food.events import (
    ACTIONS,
    ORDERS,
    RESTAURANT_UPDATES,
    STATUSES,
    Feed,
)
from tierflow.plans.ride.entities import PAYMENTS
from tierflow.plans.streams import aggregates, merges
from tierflow.streaming.replay import Instalments, replay_batches


def upserted_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each payment, maintained by incremental upserts."""
    return replay_batches(
        merges.upsert_payments,
        Instalments.along(PAYMENTS.archived(spark, data_dir), "drop_no"),
    ).read()


def restaurant_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 history of restaurants, corrected for late-arriving updates."""
    return (
        replay_batches(
            merges.restaurant_history,
            _build_ordered_batches(spark, data_dir, RESTAURANT_UPDATES),
        )
        .read()
        .drop("message_id")
    )


def first_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders deduplicated to remove producer retries."""
    return replay_batches(
        aggregates.first_orders, _build_ordered_batches(spark, data_dir, ORDERS)
    ).read()


def delivery_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each placed order was delivered within the one-hour SLA and, if so, when."""
    orders = _build_ordered_batches(spark, data_dir, ORDERS)
    statuses = _build_ordered_batches(spark, data_dir, STATUSES)
    return replay_batches(merges.match_deliveries, orders, statuses).read()


def partner_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delivery partner's sessions, separated by more than 30 minutes of inactivity."""
    return replay_batches(
        merges.partner_sessions, _build_ordered_batches(spark, data_dir, STATUSES)
    ).read()


def hourly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders and sales per city and hour of event time."""
    return replay_batches(
        aggregates.hourly_sales, _build_ordered_batches(spark, data_dir, ORDERS)
    ).read()


def complaint_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return complaints per category over 24-hour sliding windows."""
    return replay_batches(
        aggregates.complaint_windows, _build_ordered_batches(spark, data_dir, ACTIONS)
    ).read()


def order_tracker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current status and last known position of every order."""
    return (
        replay_batches(
            merges.order_tracker, _build_ordered_batches(spark, data_dir, STATUSES)
        )
        .read()
        .drop(*merges.TRACKER_METADATA_COLUMNS)
    )


def _build_ordered_batches(
    spark: SparkSession, data_dir: str, feed: Feed
) -> Instalments:
    return Instalments.along(feed.archived(spark, data_dir), "message_id")
