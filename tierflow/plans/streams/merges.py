"""Streaming jobs that use their output table as state. Each micro-batch rewrites only the partitions it can affect.

Spark's streaming session windows and stream-stream outer joins require a watermark, which would drop late events.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tierflow.frames import union_by_name
from tierflow.functions.times import OPEN_END
from tierflow.operators.asof import asof_join
from tierflow.operators.dedup import latest_per_key
from tierflow.operators.history import with_valid_to
from tierflow.operators.intervals import group_by_session, preaggregate_intervals
from tierflow.operators.skew import repartition_unless_skewed, find_hot_keys
from tierflow.plans.food.events import (
    ORDER_SCHEMA,
    RESTAURANT_UPDATE_SCHEMA,
    STAGE_NO,
    STATUS_SCHEMA,
    get_delivered_events,
)
from tierflow.plans.food.orders import RESTAURANT_STATE_COLUMNS
from tierflow.plans.ride.entities import RECENCY_COLUMNS, classify_payment
from tierflow.sources.partitioning import id_partition_expr, time_partition_expr
from tierflow.streaming.sinks import Sink, cached_batch, make_partition_merge_writer

SESSION_GAP_MINUTES = 30
DELIVERY_SLA_MINUTES = 60

# Columns of the `order_tracker` table that identify the source events of the current status and position.
TRACKER_METADATA_COLUMNS = ("status_report", "position_report")

_PARTNER_ID_COLUMN = "delivery_partner_id"
_DELIVERY_SLA_INTERVAL = f"INTERVAL {DELIVERY_SLA_MINUTES} MINUTES"


def upsert_payments(payments: DataFrame, sink: Sink) -> StreamingQuery:
    """Classify bronze payment records and upsert the latest one per payment, regardless of arrival order."""
    partition_expr = id_partition_expr(sink.table.spark, "payment_id")
    upsert_batch = make_partition_merge_writer(
        sink.table,
        partition_expr,
        lambda df: latest_per_key(df, ["payment_id"], RECENCY_COLUMNS),
    )
    return sink.start(classify_payment(payments), upsert_batch)


def order_tracker(statuses: DataFrame, sink: Sink) -> StreamingQuery:
    """Maintain each order's current status and last known position.

    Each status event becomes a partial state, and states are merged with min and max. This lets tasks pre-aggregate
    their events, and prevents a late event from overwriting newer values.
    """
    event_order_expr = "struct(timestamp, stage, message_id)"
    has_location = "location.latitude IS NOT NULL AND location.longitude IS NOT NULL"
    states = (
        STATUS_SCHEMA.parse(
            statuses,
            ["order_id", "timestamp", "status", _PARTNER_ID_COLUMN, "location"],
            ["message_id"],
        )
        .selectExpr("*", f"{STAGE_NO} AS stage")
        .where("order_id IS NOT NULL AND timestamp IS NOT NULL AND stage IS NOT NULL")
        .selectExpr(
            "order_id",
            "status",
            _PARTNER_ID_COLUMN,
            "location.*",
            "timestamp AS first_seen",
            "stage AS furthest_stage",
            f"{event_order_expr} AS status_report",
            f"if({has_location}, {event_order_expr}, NULL) AS position_report",
        )
    )
    partition_expr = id_partition_expr(sink.table.spark, "order_id")
    return sink.start(
        states,
        make_partition_merge_writer(sink.table, partition_expr, _merge_order_states),
    )


def restaurant_history(updates: DataFrame, sink: Sink) -> StreamingQuery:
    """Maintain an SCD Type 2 history of restaurants, where a late update adjusts the previous version's `valid_to`.

    The last message breaks ties between updates with the same timestamp, so versions store their `message_id`. The
    table is partitioned by `valid_to`, and partitions that end before a batch's earliest update are pruned.
    """
    key_columns = ["restaurant_id"]
    state_columns = ["restaurant_name", *RESTAURANT_STATE_COLUMNS, "message_id"]
    versions = (
        RESTAURANT_UPDATE_SCHEMA.parse(
            updates,
            [*key_columns, "timestamp", *state_columns[:-1]],
            keep=["message_id"],
        )
        .where("restaurant_id IS NOT NULL AND timestamp IS NOT NULL")
        .selectExpr(*key_columns, "timestamp AS valid_from", *state_columns)
    )

    @cached_batch
    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        bounds_df = batch_df.selectExpr(f"least(valid_from, {OPEN_END}) AS valid_to")
        affected_partitions = sink.table.partitions_for(
            bounds_df, time_partition_expr(sink.table.spark, "valid_to"), and_later=True
        )
        combined_df = union_by_name([batch_df, affected_partitions.read()]).drop(
            "valid_to"
        )
        hot_keys = find_hot_keys(combined_df, key_columns)
        deduped_df = latest_per_key(
            repartition_unless_skewed(combined_df, key_columns, hot_keys),
            [*key_columns, "valid_from"],
            ["message_id"],
        )
        affected_partitions.replace(
            with_valid_to(deduped_df, key_columns, hot_keys).select(
                *key_columns, "valid_from", "valid_to", *state_columns
            ),
            batch_id,
        )

    return sink.start(versions, write_batch)


def match_deliveries(
    orders: DataFrame, statuses: DataFrame, sink: Sink
) -> StreamingQuery:
    """Match each placed order to its first delivery within `DELIVERY_SLA_MINUTES`, or null if there is none yet.

    A delivery event may arrive before its order, so all deliveries are stored in a side table. Both tables are
    partitioned by time, and a batch reads only the partitions within the SLA window of its events.
    """
    deliveries_table = sink.side_table("deliveries")
    order_partition_expr, delivery_partition_expr = (
        time_partition_expr(sink.table.spark, column)
        for column in ("order_timestamp", "delivered_at")
    )
    placed_orders = (
        ORDER_SCHEMA.parse(orders, ["order_id", "timestamp"])
        .toDF("order_id", "order_timestamp")
        .dropna()
    )
    delivery_events = (
        get_delivered_events(statuses, "timestamp")
        .toDF("order_id", "delivered_at")
        .dropna()
    )

    @cached_batch
    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not deliveries_table.has_reached(batch_id):
            merge_deliveries = make_partition_merge_writer(
                deliveries_table, delivery_partition_expr, lambda df: df.distinct()
            )
            merge_deliveries(
                batch_df.select("order_id", "delivered_at").dropna(), batch_id
            )
        times_template = (
            "explode(array_compact(array(order_timestamp, delivered_at, {})))"
        )
        order_times = batch_df.selectExpr(
            f"{times_template.format(f'delivered_at - {_DELIVERY_SLA_INTERVAL}')} AS order_timestamp"
        )
        delivery_times = batch_df.selectExpr(
            f"{times_template.format(f'order_timestamp + {_DELIVERY_SLA_INTERVAL}')} AS delivered_at"
        )
        affected_partitions = sink.table.partitions_for(
            order_times, order_partition_expr
        )
        combined_orders = union_by_name(
            [batch_df.where("order_timestamp IS NOT NULL"), affected_partitions.read()]
        )
        affected_partitions.replace(
            _matches(
                combined_orders,
                deliveries_table.partitions_for(
                    delivery_times, delivery_partition_expr
                ).read(),
            ),
            batch_id,
        )

    return sink.start(union_by_name([placed_orders, delivery_events]), write_batch)


def partner_sessions(statuses: DataFrame, sink: Sink) -> StreamingQuery:
    """Sessionize each partner's status events, ending a session after more than `SESSION_GAP_MINUTES` of inactivity.

    A late event can move a session's start or merge two sessions. Sessions are partitioned by end time, and
    partitions that end more than the session gap before a batch's earliest event are pruned.
    """
    events = STATUS_SCHEMA.parse(statuses, [_PARTNER_ID_COLUMN, "timestamp"]).dropna()

    @cached_batch
    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        bounds_df = batch_df.selectExpr(
            f"timestamp - INTERVAL {SESSION_GAP_MINUTES} MINUTES AS last_seen"
        )
        affected_partitions = sink.table.partitions_for(
            bounds_df,
            time_partition_expr(sink.table.spark, "last_seen"),
            and_later=True,
        )
        event_intervals = batch_df.selectExpr(
            _PARTNER_ID_COLUMN,
            "timestamp AS starts",
            "timestamp AS ends",
            "1L AS messages",
        )
        intervals = preaggregate_intervals(
            event_intervals, _PARTNER_ID_COLUMN, SESSION_GAP_MINUTES
        )
        if sink.table.exists:
            intervals = intervals.union(affected_partitions.read())
        sessions = group_by_session(
            intervals, _PARTNER_ID_COLUMN, SESSION_GAP_MINUTES
        ).agg(
            F.expr("min(starts) AS session_start"),
            F.expr("max(ends) AS last_seen"),
            F.expr("sum(messages) AS total"),
        )
        affected_partitions.replace(
            sessions.selectExpr(
                _PARTNER_ID_COLUMN, "session_start", "last_seen", "total AS messages"
            ),
            batch_id,
        )

    return sink.start(events, write_batch)


def _merge_order_states(states: DataFrame) -> DataFrame:
    return (
        states.groupBy("order_id")
        .agg(
            F.expr(
                f"max(struct(status_report, status, {_PARTNER_ID_COLUMN})) AS latest"
            ),
            F.expr(
                "max(if(position_report IS NULL, NULL, struct(position_report, latitude, longitude))) AS sighting"
            ),
            F.expr("min(first_seen) AS first_seen"),
            F.expr("max(furthest_stage) AS furthest_stage"),
        )
        .selectExpr(
            "order_id",
            "latest.status",
            "latest.status_report.timestamp AS status_timestamp",
            f"latest.{_PARTNER_ID_COLUMN}",
            "sighting.latitude",
            "sighting.longitude",
            "first_seen",
            "furthest_stage",
            "latest.status_report",
            "sighting.position_report",
        )
    )


def _matches(orders: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return each distinct order with the earlier of its stored delivery and its first on-time match in `deliveries`."""
    deduped_orders = orders.groupBy("order_id", "order_timestamp").agg(
        F.expr("min(delivered_at) AS stored_at")
    )
    hot_keys = find_hot_keys(union_by_name([orders, deliveries]), ["order_id"])
    within_sla = f"nearest.delivered_at <= order_timestamp + {_DELIVERY_SLA_INTERVAL}"
    return (
        asof_join(
            deduped_orders,
            deliveries,
            "order_id",
            "order_timestamp",
            "delivered_at",
            hot_keys,
            forward=True,
        )
        .selectExpr(
            "*",
            f"least(stored_at, if({within_sla}, nearest.delivered_at, NULL)) AS delivered_at",
        )
        .selectExpr(
            "order_id",
            "order_timestamp",
            "delivered_at",
            "delivered_at IS NOT NULL AS on_time",
        )
    )
