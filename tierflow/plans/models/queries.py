"""Run the ML models on archived data. Every public function takes a SparkSession and the archive directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tierflow.plans.food.events import (
    ACTIONS,
    ORDERS,
    RESTAURANT_UPDATES,
    STATUSES,
    read_archived_messages,
)
from tierflow.plans.models import deliveries, fares, recommendations
from tierflow.plans.ride.entities import TRIPS, VEHICLES

# By default, models are trained on data before this date and score the rest.
TRAINING_CUTOFF = date(2025, 4, 14)


def predicted_fares(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Return the actual and predicted fare of each trip starting on or after `cutoff`."""
    return fares.predict_fares(
        TRIPS.archived(spark, data_dir), VEHICLES.archived(spark, data_dir), cutoff
    )


def predicted_delivery_times(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Return actual delivery minutes and the order-time prediction for orders placed on or after `cutoff`."""
    topics = read_archived_messages(
        spark, data_dir, ORDERS, STATUSES, RESTAURANT_UPDATES
    )
    return deliveries.predict_durations(*topics, cutoff)


def complaint_risks(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Return the complaint label and predicted probability for delivered orders placed on or after `cutoff`."""
    topics = read_archived_messages(spark, data_dir, ORDERS, STATUSES, ACTIONS)
    return deliveries.predict_complaint_risk(*topics, cutoff)


def delivery_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each drop-off location with its assigned delivery zone within the city."""
    return deliveries.cluster_delivery_zones(
        *read_archived_messages(spark, data_dir, ORDERS, STATUSES)
    )


def recommended_restaurants(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Recommend five restaurants per customer, excluding those they ordered from before `cutoff`."""
    return recommendations.recommend(ORDERS.archived(spark, data_dir), cutoff)
