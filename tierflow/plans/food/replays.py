"""Replay all or part of the food job, using archived message tables in place of the topics.

Every public function takes a SparkSession and the archive directory, builds its tables or topics in a new
scratch location, and returns the final stored result.
"""

from dataclasses import replace
from datetime import datetime
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from tierflow.frames import union_by_name
from tierflow.functions.sql import literal, timestamp_ntz_literal
from tierflow.operators.stored import snapshot, upsert
from tierflow.plans.food import models
from tierflow.plans.food.events import (
    FEEDS,
    ORDER_SCHEMA,
    ORDERS,
    STATUSES,
    get_archived_topics,
)
from tierflow.plans.food.job import FoodJob
from tierflow.plans.food.publish import CART_SCHEMA, publish_carts
from tierflow.sources.archive import read_archived
from tierflow.sources.scratch import create_scratch_folder
from tierflow.sources.topics import FolderTopics
from tierflow.sources.warehouse import LAYERS, Warehouse

# Replays that demonstrate a table rebuild do their initial load from messages published before this time.
PREVIOUS_RUN_TIME = datetime(2025, 3, 31)

# Batch boundaries for replays that run every two weeks. A final batch covers all later messages.
SNAPSHOT_TIMES = (datetime(2025, 3, 17), PREVIOUS_RUN_TIME, datetime(2025, 4, 14))


def whole_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the job through silver, rerun it in full, and return the row counts of the 15 stored tables."""
    job = _create_job(spark, data_dir, with_catalog=True)
    job.run(["bronze", "silver"])
    job.run()
    return job.summary()


def freed_storage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the tables twice, clean up superseded data, then drop bronze; report storage after each stage."""
    job = _create_job(spark, data_dir, with_catalog=True)
    replace(job, topics=get_archived_topics(data_dir, PREVIOUS_RUN_TIME)).run()
    job.run()
    reports = {
        "cleaned": job.free_storage(
            [name for layer in LAYERS for name in job.table_names(layer)]
        )
    }
    job.reset_bronze()
    reports["dropped"] = job.free_storage(job.table_names("bronze"))
    return union_by_name(
        report.selectExpr(f"{literal(stage)} AS stage", "*")
        for stage, report in reports.items()
    )


def bronze_drain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest partial, full and then empty topics into bronze; each message is stored exactly once."""
    job = _create_job(spark, data_dir)
    for published_before in (PREVIOUS_RUN_TIME, None, datetime.min):
        replace(job, topics=get_archived_topics(data_dir, published_before)).run(
            ["bronze"]
        )
    return union_by_name(
        job.read("bronze", name).selectExpr(f"{literal(name)} AS table_name", "*")
        for name in job.feeds
    )


def silver_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed row per order message, with a flattened address and nested items."""
    return _build_table(spark, data_dir, "silver", "orders")


def silver_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per line item of each order message."""
    return _build_table(spark, data_dir, "silver", "order_items")


def silver_delivery_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed row per delivery status event, with flattened coordinates."""
    return _build_table(spark, data_dir, "silver", "delivery_status")


def silver_restaurant_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed row per restaurant update."""
    return _build_table(spark, data_dir, "silver", "restaurant_updates")


def silver_customer_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed row per rating, review, complaint or cancellation."""
    return _build_table(spark, data_dir, "silver", "customer_actions")


def dim_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer dimension: one row per distinct customer, delivery city and zip."""
    return _build_table(spark, data_dir, "gold", "dim_customers")


def dim_restaurant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the restaurant dimension from each restaurant's latest update."""
    return _build_table(spark, data_dir, "gold", "dim_restaurant")


def fact_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the order fact table: keys, amounts, timestamp and payment method."""
    return _build_table(spark, data_dir, "gold", "fact_orders")


def fact_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the order item fact table by exploding the items of silver orders."""
    return _build_table(spark, data_dir, "gold", "fact_order_items")


def fact_delivery_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the delivery status fact table."""
    return _build_table(spark, data_dir, "gold", "fact_delivery_status")


def fact_customer_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer action fact table."""
    return _build_table(spark, data_dir, "gold", "fact_customer_actions")


def delivered_status_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the view of completed deliveries. It is defined once and reflects the rebuild of its fact table."""
    warehouse = Warehouse.in_scratch(spark, "food", with_catalog=True)

    def rebuild_facts(published_before: datetime | None) -> None:
        messages = get_archived_topics(data_dir, published_before).read(
            spark, STATUSES.archived_as
        )
        facts = models.fact_delivery_status(models.delivery_status(messages))
        warehouse.replace_table("gold", models.DELIVERED_STATUS.source, facts)

    rebuild_facts(PREVIOUS_RUN_TIME)
    models.DELIVERED_STATUS.define(warehouse)
    rebuild_facts(None)
    return models.DELIVERED_STATUS.read(warehouse)


def published_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price the archived carts, publish them as orders, and read the messages back with their totals."""
    topics = FolderTopics(create_scratch_folder(spark, "topics").path)
    publish_carts(read_archived(spark, data_dir, "cart_lines", CART_SCHEMA), topics)
    amount_cols = ["subtotal", "taxes", "total_amount"]
    orders = ORDER_SCHEMA.parse(
        topics.read(spark, ORDERS.topic),
        ["order_id", "timestamp", "items", *amount_cols],
        keep=["value"],
    )
    return orders.selectExpr(
        "order_id",
        "timestamp AS order_timestamp",
        "array_size(items) AS item_count",
        *amount_cols,
        "value",
    )


def dish_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of the last ordered price per restaurant and dish, snapshotted every two weeks."""
    warehouse = Warehouse.in_scratch(spark, "food")
    messages = ORDERS.archived(spark, data_dir)
    dishes = warehouse.table("silver", "dishes")
    history = warehouse.table("gold", "dim_dishes")
    keys = ["restaurant_id", "item_name"]
    updated_at_col = "order_timestamp"
    cutoff_filters = [
        "false",
        *(
            f"published_at < {timestamp_ntz_literal(cutoff)}"
            for cutoff in SNAPSHOT_TIMES
        ),
        "true",
    ]
    for previous_filter, current_filter in pairwise(cutoff_filters):
        order_items = models.order_items(
            models.orders(messages.where(f"NOT {previous_filter} AND {current_filter}"))
        )
        upsert(
            dishes,
            order_items.select(*keys, "price", "order_id", updated_at_col).dropna(
                subset=keys
            ),
            keys,
            updated_at_col,
        )
        snapshot(history, dishes, keys, updated_at_col)
    return history.read().drop(updated_at_col)


def _create_job(
    spark: SparkSession, data_dir: str, with_catalog: bool = False
) -> FoodJob:
    feeds = {feed.bronze_table: feed.archived_as for feed in FEEDS}
    return FoodJob(
        Warehouse.in_scratch(spark, "food", with_catalog),
        get_archived_topics(data_dir),
        feeds,
    )


def _build_table(
    spark: SparkSession, data_dir: str, layer: str, name: str
) -> DataFrame:
    job = _create_job(spark, data_dir)
    job.run(only=[name])
    return job.read(layer, name)
