"""Event producers: price carts and publish typed records to topics as JSON messages."""

import logging
from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierflow.frames import observe_metrics
from tierflow.functions.money import round_to_cents
from tierflow.functions.sql import identifier_list, quoted, struct_of
from tierflow.operators.documents import Document
from tierflow.plans.food.events import (
    ACTION_FIELD_CONDITIONS,
    FEEDS,
    ORDER_SCHEMA,
    ORDERS,
    Feed,
)
from tierflow.session import run_in_parallel
from tierflow.sources.topics import Topics

log = logging.getLogger(__name__)

TAX_RATE = Decimal("0.05")

# One row per line item of a checked-out cart. The order header fields are repeated on every row.
CART_SCHEMA = """
    order_id string, line_no int, item_name string, quantity int, price double, customer_id string,
    restaurant_id string, restaurant_name string, cuisine_type string, city string, ordered_at timestamp_ntz,
    delivery_fee double, payment_method string, delivery_address struct<street: string, city: string, zip: string>
"""

# Omit null fields and keep microsecond precision, which Spark's default timestamp format would truncate.
_JSON_OPTIONS = {
    "ignoreNullFields": "true",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def publish_all(
    records_by_topic: Mapping[str, DataFrame],
    topic_store: Topics,
    key_fields: Mapping[str, str] | None = None,
) -> dict[str, int]:
    """Publish to one or more of the four topics in parallel and return the message count per topic.

    `records_by_topic` holds cart lines for the orders topic and typed events for the others. `key_fields` optionally
    maps each of those other topics to its message key field.
    """
    feeds_by_topic = {feed.topic: feed for feed in FEEDS}

    def publish_topic(topic: str) -> int:
        if feeds_by_topic[topic] is ORDERS:
            return publish_carts(records_by_topic[topic], topic_store)
        return publish_events(
            records_by_topic[topic],
            topic_store,
            feeds_by_topic[topic],
            (key_fields or {}).get(topic),
        )

    if not records_by_topic or not records_by_topic.keys() <= feeds_by_topic.keys():
        raise ValueError(
            f"records must be for one or more of the topics {list(feeds_by_topic)}"
        )
    return dict(
        zip(
            records_by_topic,
            run_in_parallel(
                next(iter(records_by_topic.values())).sparkSession,
                publish_topic,
                records_by_topic,
            ),
        )
    )


def publish_carts(
    cart_lines: DataFrame, topic_store: Topics, topic: str = ORDERS.topic
) -> int:
    """Publish one unkeyed order message per cart and return the message count once the write completes."""
    return publish(build_priced_orders(cart_lines), topic_store, topic)


def publish_events(
    records: DataFrame, topic_store: Topics, feed: Feed, key_field: str | None = None
) -> int:
    """Publish typed records to the topic of `feed`. Columns not in its schema are passed alongside the payload."""
    extra_columns = [
        name for name in records.columns if name not in feed.document.fields
    ]
    return publish(
        prepare_outgoing_events(records, feed.document),
        topic_store,
        feed.topic,
        key_field,
        extra_columns,
    )


def build_priced_orders(cart_lines: DataFrame) -> DataFrame:
    """Aggregate each cart into an order record with line totals, subtotal, tax and grand total.

    All input and computed amounts are rounded to cents. The header comes from the cart's first line.
    Lines are deduplicated map-side before the single shuffle; a cart's distinct lines must be collected
    in one task because they form one message.
    """
    header_expr = """struct(
        customer_id, restaurant_id, restaurant_name, cuisine_type, city, ordered_at AS timestamp,
        delivery_fee AS stated_fee, delivery_address, payment_method
    )"""
    lines_expr = f"sort_array(collect_set(struct(line_no, item_name, quantity, {round_to_cents('price')} AS price)))"
    item_expr = struct_of(
        item_id="concat('ITEM', position + 1)",
        name="line.item_name",
        quantity="line.quantity",
        price="line.price",
        total=round_to_cents("line.quantity * line.price"),
    )
    subtotal_expr = f"aggregate(items.total, {round_to_cents('0')}, (so_far, total) -> {round_to_cents('so_far + coalesce(total, 0)')})"
    return (
        cart_lines.groupBy("order_id")
        .agg(
            F.expr(f"min_by({header_expr}, line_no) AS header"),
            F.expr(
                f"transform({lines_expr}, (line, position) -> {item_expr}) AS items"
            ),
        )
        .selectExpr("order_id", "header.*", "items", f"{subtotal_expr} AS subtotal")
        .selectExpr(
            "*",
            f"{round_to_cents('stated_fee')} AS delivery_fee",
            f"{round_to_cents(f'subtotal * {TAX_RATE}')} AS taxes",
        )
        .selectExpr("*", "subtotal + delivery_fee + taxes AS total_amount")
        .selectExpr(*ORDER_SCHEMA.fields)
    )


def prepare_outgoing_events(records: DataFrame, schema: Document) -> DataFrame:
    """Clean typed event records before publishing.

    Drops records whose schema fields are all null. Locations without coordinates and optional fields that
    do not apply to an action's type are set to null.
    """
    if "location" in schema.fields:
        has_coordinates = "coalesce(location.latitude, location.longitude) IS NOT NULL"
        records = records.withColumn(
            "location", F.expr(f"if({has_coordinates}, location, NULL)")
        )
    records = records.dropna(how="all", subset=list(schema.fields))
    if "action_type" in schema.fields:
        optional_columns = {
            name: F.expr(f"if({condition}, {name}, NULL)")
            for name, condition in ACTION_FIELD_CONDITIONS.items()
        }
        records = records.withColumns(optional_columns)
    return records


def publish(
    records: DataFrame,
    topic_store: Topics,
    topic: str,
    key_field: str | None = None,
    extra_columns: Sequence[str] = (),
) -> int:
    """Publish each record as a UTF-8 JSON message, block until the write completes, and return the message count.

    The message key is `key_field` as a string, or null if there is no such field. `extra_columns` are excluded from
    the payload; folder-backed topics store them as separate columns.
    """
    payload = F.expr(
        f"struct({identifier_list(name for name in records.columns if name not in extra_columns)})"
    )
    key_expr = quoted(key_field) if key_field in records.columns else "NULL"
    messages = records.select(
        F.expr(f"binary(string({key_expr})) AS key"),
        F.to_json(payload, _JSON_OPTIONS).cast("binary").alias("value"),
        *map(quoted, extra_columns),
    )
    sent_count = observe_metrics(
        lambda observed_df: topic_store.write(observed_df, topic),
        messages,
        sent="count(*)",
    )["sent"]
    log.info("sent %d messages to %s", sent_count, topic)
    return sent_count
