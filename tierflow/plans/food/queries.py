"""Food delivery reports over archived messages. Every public function takes a SparkSession and the archive folder."""

from pyspark.sql import DataFrame, SparkSession

from tierflow.plans.food import deliveries, orders, sales
from tierflow.plans.food.events import (
    ACTIONS,
    ORDERS,
    RESTAURANT_UPDATES,
    STATUSES,
    read_archived_messages,
)
from tierflow.sources.warehouse import Warehouse


def order_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the order event log to a gold table with catalog descriptions and return its rows."""
    events = orders.build_event_log(
        *read_archived_messages(spark, data_dir, ORDERS, STATUSES, ACTIONS)
    )
    warehouse = Warehouse.in_scratch(spark, "food", with_catalog=True)
    return warehouse.replace_table(
        "gold", "order_event_log", events, orders.EVENT_LOG_DESCRIPTION
    ).read()


def order_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's milestones, outcome and delivery time."""
    return orders.build_order_lifecycle(
        *read_archived_messages(spark, data_dir, ORDERS, STATUSES, ACTIONS)
    )


def orders_with_restaurant_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order with its restaurant's state as of the order time, flagged if the restaurant was closed."""
    return orders.with_restaurant_state(
        *read_archived_messages(spark, data_dir, ORDERS, RESTAURANT_UPDATES)
    )


def delivery_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of orders that reached each delivery stage, per city."""
    return deliveries.build_funnel(
        *read_archived_messages(spark, data_dir, ORDERS, STATUSES)
    )


def delivery_estimate_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return courier ETA error metrics per status."""
    return deliveries.compute_eta_accuracy(STATUSES.archived(spark, data_dir))


def partner_distance_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distance travelled per delivery partner and day."""
    return deliveries.compute_daily_distance(STATUSES.archived(spark, data_dir))


def delivery_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate p50, p90 and p99 delivery times per city."""
    return deliveries.compute_duration_percentiles(
        *read_archived_messages(spark, data_dir, ORDERS, STATUSES)
    )


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders, customers and sales over every combination of city, cuisine and payment method."""
    return sales.cube(ORDERS.archived(spark, data_dir))


def restaurant_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales, ratings, complaints and cancellations per restaurant."""
    return sales.build_restaurant_scorecard(
        *read_archived_messages(spark, data_dir, ORDERS, ACTIONS)
    )


def restaurant_rolling_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled daily sales per restaurant, with rolling seven-day totals."""
    return sales.compute_rolling_sales(ORDERS.archived(spark, data_dir))


def top_dishes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five best-selling dishes per city and week."""
    return sales.find_top_dishes(ORDERS.archived(spark, data_dir))


def dish_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of dishes ordered together, with support, confidence and lift."""
    return sales.find_dish_pairs(ORDERS.archived(spark, data_dir))


def customer_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's recency, frequency and monetary (RFM) scores, from 1 to 5."""
    return sales.compute_rfm_scores(ORDERS.archived(spark, data_dir))
