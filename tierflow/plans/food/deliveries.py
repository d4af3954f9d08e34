"""Delivery metrics. The functions take raw topic DataFrames with `message_id`, `published_at` and `value`."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierflow.functions.geo import VALID_POSITION, haversine_km
from tierflow.functions.sql import array_of, literal, struct_of
from tierflow.functions.times import minutes_between
from tierflow.operators.running import previous_row, with_running_aggregates
from tierflow.operators.skew import repartition_unless_skewed, salted_join
from tierflow.plans.food.events import (
    STAGE_NO,
    STAGES,
    STATUS_SCHEMA,
    get_delivery_times,
    find_hot_message_keys,
    get_placed_orders,
)

# Accuracy for percentile_approx: the relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000


def build_funnel(orders: DataFrame, statuses: DataFrame) -> DataFrame:
    """Count, per city and stage, the orders that reported the stage and those that reached or passed it.

    Each order's statuses are aggregated into a bitmask with one bit per stage. Later stages use higher bits,
    so an order has reached a stage if and only if its bitmask is at least the value of that stage's bit.
    """

    def reached_count_expr(stage_no: int) -> str:
        return f"count_if(seen >= {1 << stage_no})" if stage_no else "count(*)"

    stage_structs = [
        struct_of(
            stage_no=stage_no,
            status=literal(status),
            orders="count(*)",
            reached=reached_count_expr(stage_no),
            reported=f"count_if(getbit(seen, {stage_no}) = 1)",
            conversion=f"try_divide({reached_count_expr(stage_no)}, {reached_count_expr(stage_no - 1)})",
        )
        for stage_no, status in enumerate(STAGES, 1)
    ]
    stage_bitmasks = (
        STATUS_SCHEMA.parse(statuses, ["order_id", "status"])
        .groupBy("order_id")
        .agg(F.expr(f"bit_or(shiftleft(1, {STAGE_NO})) AS seen"))
    )
    return (
        get_placed_orders(orders, "city")
        .join(stage_bitmasks, "order_id", "left")
        .groupBy("city")
        .agg(F.expr(f"{array_of(stage_structs)} AS stages"))
        .selectExpr("city", "inline(stages)")
    )


def compute_eta_accuracy(statuses: DataFrame) -> DataFrame:
    """Compute courier ETA error in minutes per status. A positive error means the delivery was late."""
    join_keys = ["order_id"]
    hot_keys = find_hot_message_keys(statuses, STATUS_SCHEMA, join_keys)
    estimates = STATUS_SCHEMA.parse(
        statuses, [*join_keys, "status", "timestamp", "estimated_delivery_minutes"]
    ).where("status IS NOT NULL AND estimated_delivery_minutes >= 0")
    return (
        salted_join(
            repartition_unless_skewed(estimates, join_keys, hot_keys).distinct(),
            get_delivery_times(statuses),
            join_keys,
            hot_keys,
        )
        .where("timestamp < delivered_at")
        .selectExpr(
            "status",
            f"{minutes_between('timestamp', 'delivered_at')} - estimated_delivery_minutes AS error",
        )
        .groupBy("status")
        .agg(
            F.expr("count(*) AS reports"),
            F.expr("avg(error) AS mean_error"),
            F.expr("avg(abs(error)) AS mean_abs_error"),
            F.expr("count_if(error > 0) / count(*) AS late_share"),
        )
    )


def compute_daily_distance(statuses: DataFrame) -> DataFrame:
    """Sum the kilometres between consecutive positions on the same order, per delivery partner and day."""
    partition_keys = ["delivery_partner_id", "order_id"]
    point_columns = ["timestamp", "latitude", "longitude"]
    hot_keys = find_hot_message_keys(statuses, STATUS_SCHEMA, partition_keys)
    positions = STATUS_SCHEMA.parse(
        statuses, [*partition_keys, "timestamp", "location"]
    ).selectExpr(*partition_keys, "timestamp", "location.*")
    points = repartition_unless_skewed(
        positions.dropna().where(VALID_POSITION), partition_keys, hot_keys
    ).distinct()
    distance_expr = haversine_km(
        "before.latitude", "before.longitude", "latitude", "longitude"
    )
    return (
        with_running_aggregates(
            points,
            partition_keys,
            point_columns,
            {"before": previous_row(*point_columns)},
            hot_keys,
        )
        .groupBy("delivery_partner_id", F.expr("date(timestamp) AS report_date"))
        .agg(
            F.expr("count(*) AS points"),
            # Count each order's first point of the day to avoid the extra shuffle of a distinct count.
            F.expr(
                "count_if(date(before.timestamp) IS DISTINCT FROM date(timestamp)) AS orders"
            ),
            F.expr(f"coalesce(sum({distance_expr}), 0) AS distance_km"),
        )
    )


def compute_duration_percentiles(orders: DataFrame, statuses: DataFrame) -> DataFrame:
    """Compute the approximate p50, p90 and p99 of order-to-delivery time in minutes for each city."""
    duration_expr = minutes_between("timestamp", "delivered_at")
    return (
        get_placed_orders(orders, "city", "timestamp")
        .join(get_delivery_times(statuses), "order_id")
        .where("delivered_at > timestamp")
        .groupBy("city")
        .agg(
            F.expr("count(*) AS deliveries"),
            F.expr(
                f"percentile_approx({duration_expr}, array(0.5, 0.9, 0.99), {_QUANTILE_ACCURACY}) AS quantiles"
            ),
        )
        .selectExpr(
            "city",
            "deliveries",
            "quantiles[0] AS p50",
            "quantiles[1] AS p90",
            "quantiles[2] AS p99",
        )
    )
