"""Order history reports. The functions take raw topic DataFrames with `message_id`, `published_at` and `value`."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierflow.frames import union_by_name
from tierflow.functions.sql import array_of, first_matching_label, literal
from tierflow.functions.times import minutes_between
from tierflow.operators.asof import asof_join
from tierflow.operators.documents import Document, prefilter_by_keyword
from tierflow.plans.food.events import (
    ACTION_SCHEMA,
    ORDER_SCHEMA,
    RESTAURANT_UPDATE_SCHEMA,
    STAGES,
    STATUS_SCHEMA,
    find_hot_message_keys,
    get_placed_orders,
)
from tierflow.sources.warehouse import Description

EVENT_LOG_DESCRIPTION = Description(
    "Everything that happened to each order: one row per order message, courier report and customer action.",
    {
        "source": "The kind of message: order, status or action.",
        "message_id": "The position of the message in its topic.",
        "order_id": "The order that the message is about. It need not be a known order.",
        "event_type": "ORDERED, the reported status or the type of action.",
        "actor_id": "The delivery partner for a report, otherwise the customer.",
        "event_time": "When it happened, in local time; null if the message does not say.",
    },
)

RESTAURANT_STATE_COLUMNS = (
    "is_accepting_orders",
    "average_prep_time_minutes",
    "rating",
)


def build_event_log(
    orders: DataFrame, statuses: DataFrame, actions: DataFrame
) -> DataFrame:
    """Union the order, status and action messages that have an `order_id`. See `EVENT_LOG_DESCRIPTION` for columns."""

    def parse_events(
        source: str,
        messages: DataFrame,
        schema: Document,
        type_field: str | None,
        actor_field: str,
    ) -> DataFrame:
        fields = [
            "order_id",
            actor_field,
            "timestamp",
            *([type_field] if type_field else []),
        ]
        return (
            schema.parse(messages, fields, keep=["message_id"])
            .where("order_id IS NOT NULL")
            .selectExpr(
                literal(source),
                "message_id",
                "order_id",
                type_field or "'ORDERED'",
                actor_field,
                "timestamp",
            )
            .toDF(*EVENT_LOG_DESCRIPTION.columns)
        )

    return union_by_name(
        [
            parse_events("order", orders, ORDER_SCHEMA, None, "customer_id"),
            parse_events(
                "status", statuses, STATUS_SCHEMA, "status", "delivery_partner_id"
            ),
            parse_events(
                "action", actions, ACTION_SCHEMA, "action_type", "customer_id"
            ),
        ]
    )


def build_order_lifecycle(
    orders: DataFrame, statuses: DataFrame, actions: DataFrame
) -> DataFrame:
    """Return one row per order with the earliest timestamp of each stage, the outcome and an out-of-order flag."""
    milestone_exprs = {
        f"{stage.lower()}_at": f"min(timestamp) FILTER (WHERE status = {literal(stage)})"
        for stage in STAGES
    }
    milestones = (
        STATUS_SCHEMA.parse(statuses, ["order_id", "status", "timestamp"])
        .groupBy("order_id")
        .agg(*[F.expr(f"{expr} AS {name}") for name, expr in milestone_exprs.items()])
    )
    cancellations = (
        ACTION_SCHEMA.parse(
            prefilter_by_keyword(actions, "CANCELLATION"),
            ["order_id", "action_type", "timestamp"],
        )
        .where("action_type = 'CANCELLATION'")
        .groupBy("order_id")
        .agg(F.expr("min(timestamp) AS cancelled_at"))
    )
    outcome_conditions = {
        "delivered": "delivered_at IS NOT NULL",
        "cancelled": "cancelled_at IS NOT NULL",
    }
    non_null_timestamps = f"array_compact({array_of(milestone_exprs)})"
    return (
        get_placed_orders(orders, "restaurant_id", "timestamp")
        .withColumnRenamed("timestamp", "ordered_at")
        .join(milestones, "order_id", "left")
        .join(cancellations, "order_id", "left")
        .selectExpr(
            "*",
            f"{first_matching_label(outcome_conditions, otherwise='open')} AS outcome",
            f"{minutes_between('ordered_at', 'delivered_at')} AS delivery_minutes",
            f"{non_null_timestamps} != sort_array({non_null_timestamps}) AS out_of_order",
        )
    )


def with_restaurant_state(
    orders: DataFrame, updates: DataFrame, *fields: str
) -> DataFrame:
    """Join each order, including `fields`, to its restaurant's latest state as of the order timestamp."""
    join_key = "restaurant_id"
    states = RESTAURANT_UPDATE_SCHEMA.parse(
        updates, [join_key, "timestamp", *RESTAURANT_STATE_COLUMNS], keep=["message_id"]
    )
    hot_keys = find_hot_message_keys(
        orders.select("value").union(updates.select("value")), ORDER_SCHEMA, [join_key]
    )
    placed_orders = get_placed_orders(orders, join_key, "timestamp", *fields)
    return asof_join(
        placed_orders, states, join_key, "timestamp", "timestamp", hot_keys
    ).selectExpr(
        "order_id",
        join_key,
        "timestamp AS order_timestamp",
        *fields,
        "nearest.timestamp AS update_timestamp",
        *[f"nearest.{name}" for name in RESTAURANT_STATE_COLUMNS],
        "nearest.is_accepting_orders IS FALSE AS while_closed",
    )
