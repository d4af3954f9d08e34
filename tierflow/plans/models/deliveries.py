"""ML models for deliveries. The functions take raw topics: `message_id`, `published_at`, `value`."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierflow.functions.geo import VALID_POSITION
from tierflow.functions.times import minutes_between
from tierflow.operators.clustering import cluster_points
from tierflow.operators.documents import prefilter_by_keyword
from tierflow.operators.skew import repartition_unless_skewed, salted_join
from tierflow.plans.food.events import (
    ACTION_SCHEMA,
    STATUS_SCHEMA,
    get_delivered_events,
    get_delivery_times,
    find_hot_message_keys,
    get_placed_orders,
)
from tierflow.plans.food.orders import with_restaurant_state
from tierflow.plans.models.training import LinearModel

# A longer time between order and delivery indicates a reused order ID.
MAX_DELIVERY_MINUTES = 240

# Durations are log-transformed so that long outliers do not dominate the fit. Adding this offset in minutes
# first keeps near-zero durations caused by clock skew from dominating instead.
_LOG_OFFSET = 10

ZONES_PER_CITY = 5
ZONE_TOLERANCE_DEGREES = 0.0005

# Cap the item count, since line items beyond the first few have little effect.
_CAPPED_ITEM_COUNT = "least(coalesce(item_count, 0), 8)"

DURATION_MODEL = LinearModel(
    label=f"ln(delivery_minutes + {_LOG_OFFSET})",
    family="gaussian",
    numbers=[
        "least(greatest(average_prep_time_minutes, 0), 120)",
        "int(average_prep_time_minutes IS NULL)",
        _CAPPED_ITEM_COUNT,
    ],
    categories=["hour(order_timestamp)", "city", "delivery_zip"],
    buckets=512,
    shrinkage=20,
)

COMPLAINT_MODEL = LinearModel(
    label="int(complained)",
    family="binomial",
    numbers=[
        "least(minutes, 90)",
        f"int(minutes > {MAX_DELIVERY_MINUTES})",
        "least(greatest(minutes - first_estimate, 0), 30)",
        _CAPPED_ITEM_COUNT,
    ],
    categories=["cuisine_type"],
    buckets=64,
    shrinkage=50,
)


def predict_durations(
    orders: DataFrame, statuses: DataFrame, updates: DataFrame, cutoff: date
) -> DataFrame:
    """Train on orders before `cutoff` and predict later delivery durations, using only features known at order time."""
    delivered_orders = (
        with_restaurant_state(orders, updates, "city", "delivery_zip", "item_count")
        .join(get_delivery_times(statuses), "order_id")
        .selectExpr(
            "*",
            f"{minutes_between('order_timestamp', 'delivered_at')} AS delivery_minutes",
        )
        .where(f"delivery_minutes > 0 AND delivery_minutes <= {MAX_DELIVERY_MINUTES}")
    )
    predictions = DURATION_MODEL.predict_later(
        delivered_orders, "order_timestamp", cutoff, ["order_id", "delivery_minutes"]
    )
    minutes_expr = (
        f"least(greatest(exp(prediction) - {_LOG_OFFSET}, 0), {MAX_DELIVERY_MINUTES})"
    )
    return predictions.selectExpr(
        "order_id", "delivery_minutes", f"{minutes_expr} AS predicted_minutes"
    )


def predict_complaint_risk(
    orders: DataFrame, statuses: DataFrame, actions: DataFrame, cutoff: date
) -> DataFrame:
    """Train on delivered orders placed before `cutoff` and predict the complaint probability of later ones."""
    status_summary = (
        STATUS_SCHEMA.parse(
            statuses, ["order_id", "status", "timestamp", "estimated_delivery_minutes"]
        )
        .groupBy("order_id")
        .agg(
            F.expr(
                "min(timestamp) FILTER (WHERE status = 'DELIVERED') AS delivered_at"
            ),
            F.expr(
                "max(estimated_delivery_minutes) FILTER (WHERE status = 'PLACED') AS first_estimate"
            ),
        )
    )
    complaints = (
        ACTION_SCHEMA.parse(
            prefilter_by_keyword(actions, "COMPLAINT"), ["order_id", "action_type"]
        )
        .where("action_type = 'COMPLAINT'")
        .distinct()
    )
    delivered_orders = (
        get_placed_orders(orders, "timestamp", "cuisine_type", "item_count")
        .join(status_summary, "order_id")
        .where("timestamp < delivered_at")
        .join(complaints, "order_id", "left")
        .selectExpr(
            "*",
            "action_type IS NOT NULL AS complained",
            f"{minutes_between('timestamp', 'delivered_at')} AS minutes",
        )
    )
    predictions = COMPLAINT_MODEL.predict_later(
        delivered_orders, "timestamp", cutoff, ["order_id", "complained"]
    )
    return predictions.withColumnRenamed("prediction", "risk")


def cluster_delivery_zones(orders: DataFrame, statuses: DataFrame) -> DataFrame:
    """Cluster each city's drop-off locations into at most `ZONES_PER_CITY` compact zones."""
    join_keys = ["order_id"]
    hot_keys = find_hot_message_keys(statuses, STATUS_SCHEMA, join_keys)
    dropoffs = (
        get_delivered_events(statuses, "location")
        .select(*join_keys, "location.*")
        .where(VALID_POSITION)
    )
    points = (
        salted_join(
            repartition_unless_skewed(dropoffs, join_keys, hot_keys).distinct(),
            get_placed_orders(orders, "city"),
            join_keys,
            hot_keys,
        )
        .where("city IS NOT NULL")
        .selectExpr("city", "latitude AS x", "longitude AS y")
        .distinct()
    )
    clustered = cluster_points(points, "city", ZONES_PER_CITY, ZONE_TOLERANCE_DEGREES)
    return clustered.toDF(
        "city",
        "latitude",
        "longitude",
        "zone_no",
        "centre_latitude",
        "centre_longitude",
    )
