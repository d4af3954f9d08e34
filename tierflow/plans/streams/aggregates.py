"""Jobs that deduplicate events using Spark's state store, so per-batch cost does not grow with stream history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tierflow.operators.dedup import deduplicate_stream
from tierflow.operators.documents import prefilter_by_keyword
from tierflow.plans.food.events import ACTION_SCHEMA, ORDER_SCHEMA, extract_order_fields
from tierflow.sources.partitioning import time_partition_expr
from tierflow.sources.tables import Table
from tierflow.streaming.sinks import Sink, make_partition_merge_writer


def first_orders(orders: DataFrame, sink: Sink) -> StreamingQuery:
    """Append each order once, from its first message. All later messages with the same id are dropped."""
    parsed_orders = extract_order_fields(
        orders,
        "customer_id",
        "restaurant_id",
        "timestamp",
        "total_amount",
        "item_count",
    )
    new_orders = deduplicate_stream(parsed_orders, ["order_id"], ["message_id"])
    return sink.start_stateful(
        new_orders.withColumnRenamed("timestamp", "order_timestamp"), sink.table.append
    )


def hourly_sales(orders: DataFrame, sink: Sink) -> StreamingQuery:
    """Maintain order counts and sales per city in hourly event-time windows. Retries are deduplicated."""
    event_columns = ["order_id", "timestamp", "city", "total_amount"]
    events = ORDER_SCHEMA.parse(orders, event_columns).where(
        "order_id IS NOT NULL AND timestamp IS NOT NULL"
    )

    def write_batch(new_events: DataFrame, batch_no: int) -> None:
        sales = (
            new_events.groupBy(F.window("timestamp", "1 hour"), "city")
            .agg(
                F.expr("count(*) AS orders"),
                F.expr("coalesce(sum(total_amount), 0) AS gross_sales"),
            )
            .selectExpr("window.start AS window_start", "city", "orders", "gross_sales")
        )
        _add_to_totals(sink.table, sales, ["window_start", "city"], batch_no)

    return sink.start_stateful(deduplicate_stream(events, event_columns), write_batch)


def complaint_windows(actions: DataFrame, sink: Sink) -> StreamingQuery:
    """Maintain complaint counts per category in 24-hour windows sliding every 6 hours. Retries are deduplicated."""
    event_columns = ["order_id", "timestamp", "complaint_category"]
    events = (
        ACTION_SCHEMA.parse(
            prefilter_by_keyword(actions, "COMPLAINT"), [*event_columns, "action_type"]
        )
        .where("action_type = 'COMPLAINT' AND timestamp IS NOT NULL")
        .drop("action_type")
    )

    def write_batch(new_events: DataFrame, batch_no: int) -> None:
        complaints = (
            new_events.groupBy(
                F.window("timestamp", "24 hours", "6 hours"), "complaint_category"
            )
            .agg(F.expr("count(*) AS complaints"))
            .selectExpr(
                "window.start AS window_start",
                "window.end AS window_end",
                "complaint_category",
                "complaints",
            )
        )
        _add_to_totals(
            sink.table,
            complaints,
            ["window_start", "window_end", "complaint_category"],
            batch_no,
        )

    return sink.start_stateful(deduplicate_stream(events, event_columns), write_batch)


def _add_to_totals(
    table: Table, increments: DataFrame, keys: list[str], batch_no: int
) -> None:
    """Add the non-key columns of `increments` to the stored totals for the same `keys`. Matching is null-safe."""
    sum_exprs = [
        F.expr(f"sum({name}) AS {name}")
        for name in increments.columns
        if name not in keys
    ]
    partition_expr = time_partition_expr(table.spark, "window_start")
    make_partition_merge_writer(
        table, partition_expr, lambda amounts: amounts.groupBy(*keys).agg(*sum_exprs)
    )(increments, batch_no)
