"""Schemas, enumerated values and topics for food delivery events."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierflow.functions.sql import case_when, literal
from tierflow.operators.dedup import earliest_per_key
from tierflow.operators.documents import Document, prefilter_by_keyword
from tierflow.operators.skew import HotKeyPredicate, find_hot_keys
from tierflow.sources.topics import FolderTopics

# Schemas of the four event types.
ORDER_SCHEMA = Document(
    {
        "order_id": "string",
        "customer_id": "string",
        "restaurant_id": "string",
        "restaurant_name": "string",
        "cuisine_type": "string",
        "city": "string",
        "timestamp": "string",
        "items": "array<struct<item_id: string, name: string, quantity: int, price: double, total: double>>",
        "subtotal": "double",
        "delivery_fee": "double",
        "taxes": "double",
        "total_amount": "double",
        "delivery_address": "struct<street: string, city: string, zip: string>",
        "payment_method": "string",
    },
    id_field="order_id",
)
STATUS_SCHEMA = Document(
    {
        "order_id": "string",
        "delivery_partner_id": "string",
        "delivery_partner_name": "string",
        "status": "string",
        "timestamp": "string",
        "location": "struct<latitude: double, longitude: double>",
        "estimated_delivery_minutes": "int",
    },
    id_field="order_id",
)
RESTAURANT_UPDATE_SCHEMA = Document(
    {
        "restaurant_id": "string",
        "restaurant_name": "string",
        "timestamp": "string",
        "update_type": "string",
        "is_accepting_orders": "boolean",
        "average_prep_time_minutes": "int",
        "rating": "double",
        "total_reviews": "int",
    },
    id_field="restaurant_id",
)
ACTION_SCHEMA = Document(
    {
        "order_id": "string",
        "customer_id": "string",
        "timestamp": "string",
        "action_type": "string",
        "food_rating": "int",
        "delivery_rating": "int",
        "complaint_category": "string",
        "cancellation_reason": "string",
    },
    id_field="order_id",
)

# Values derived from nested order fields, as (source field, expression). Projecting them early reduces shuffle size.
ORDER_DERIVED_FIELDS = {
    "item_count": ("items", "array_size(items)"),
    "dish_names": ("items", "items.name"),
    "delivery_zip": ("delivery_address", "delivery_address.zip"),
}

# Enumerated values sent by producers. Delivery stages are listed in chronological order.
STAGES = (
    "PLACED",
    "CONFIRMED",
    "PREPARING",
    "READY_FOR_PICKUP",
    "PICKED_UP",
    "OUT_FOR_DELIVERY",
    "DELIVERED",
)
PAYMENT_METHODS = ("CREDIT_CARD", "DEBIT_CARD", "UPI", "WALLET", "COD")
UPDATE_TYPES = ("MENU_UPDATE", "AVAILABILITY_CHANGE", "TIMING_CHANGE")
ACTION_TYPES = ("RATING", "REVIEW", "COMPLAINT", "CANCELLATION")
COMPLAINT_CATEGORIES = ("LATE_DELIVERY", "WRONG_ORDER", "COLD_FOOD")
CANCELLATION_REASONS = ("LONG_WAIT", "CHANGED_MIND", "PAYMENT_ISSUE")

RATING_FIELDS = ("food_rating", "delivery_rating")
RATING_RANGE = "BETWEEN 1 AND 5"

# The condition under which each optional action field applies.
ACTION_FIELD_CONDITIONS = {
    **dict.fromkeys(RATING_FIELDS, "action_type IN ('RATING', 'REVIEW')"),
    "complaint_category": "action_type = 'COMPLAINT'",
    "cancellation_reason": "action_type = 'CANCELLATION'",
}

# Maps `status` to its 1-based stage number; null for an unknown status.
STAGE_NO = case_when(
    {f"status = {literal(stage)}": stage_no for stage_no, stage in enumerate(STAGES, 1)}
)


@dataclass(frozen=True)
class Feed:
    """The schema, live topic, archive table and bronze table of one event type."""

    document: Document
    topic: str
    archived_as: str
    bronze_table: str

    def archived(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the feed's messages from its archive table, falling back to its topic folder."""
        for topic_store, name in (
            (get_archived_topics(data_dir), self.archived_as),
            (FolderTopics(data_dir), self.topic),
        ):
            if topic_store.exists(spark, name):
                return topic_store.read(spark, name)
        raise FileNotFoundError(
            f"{data_dir} holds neither the table {self.archived_as} nor the topic {self.topic}"
        )


ORDERS = Feed(ORDER_SCHEMA, "orders", "order_messages", "raw_orders")
STATUSES = Feed(
    STATUS_SCHEMA, "delivery_status", "status_messages", "raw_delivery_status"
)
RESTAURANT_UPDATES = Feed(
    RESTAURANT_UPDATE_SCHEMA,
    "restaurant-updates",
    "restaurant_messages",
    "raw_restaurant_updates",
)
ACTIONS = Feed(
    ACTION_SCHEMA, "customer-actions", "action_messages", "raw_customer_actions"
)

FEEDS = (ORDERS, STATUSES, RESTAURANT_UPDATES, ACTIONS)


def get_archived_topics(
    data_dir: str, published_before: datetime | None = None
) -> FolderTopics:
    """Return a topic store over an archive folder's message tables, optionally as of an earlier time."""
    return FolderTopics(data_dir, ".parquet", published_before)


def read_archived_messages(
    spark: SparkSession, data_dir: str, *feeds: Feed
) -> list[DataFrame]:
    """Read the messages of each feed from an archive folder."""
    return [feed.archived(spark, data_dir) for feed in feeds]


def extract_order_fields(order_messages: DataFrame, *fields: str) -> DataFrame:
    """Extract `order_id`, `message_id` and `fields` from each message with a non-null `order_id`.

    `fields` may include keys of `ORDER_DERIVED_FIELDS`.
    """
    projections = {
        name: ORDER_DERIVED_FIELDS.get(name, (name, name)) for name in fields
    }
    source_fields = dict.fromkeys(
        ["order_id", *(source for source, _ in projections.values())]
    )
    return (
        ORDER_SCHEMA.parse(order_messages, list(source_fields), keep=["message_id"])
        .where("order_id IS NOT NULL")
        .selectExpr(
            "order_id",
            "message_id",
            *[f"{expr} AS {name}" for name, (_, expr) in projections.items()],
        )
    )


def get_placed_orders(order_messages: DataFrame, *fields: str) -> DataFrame:
    """Return `order_id` and `fields` from each order's first message; later ones are retries or reused IDs."""
    return earliest_per_key(
        extract_order_fields(order_messages, *fields), ["order_id"], ["message_id"]
    ).drop("message_id")


def get_delivered_events(status_messages: DataFrame, *fields: str) -> DataFrame:
    """Return `order_id` and `fields` for every DELIVERED status event with a non-null `order_id`."""
    parsed = STATUS_SCHEMA.parse(
        prefilter_by_keyword(status_messages, "DELIVERED"),
        ["order_id", "status", *fields],
    )
    return parsed.where("status = 'DELIVERED' AND order_id IS NOT NULL").drop("status")


def get_delivery_times(status_messages: DataFrame) -> DataFrame:
    """Return the earliest DELIVERED timestamp for each `order_id` as `delivered_at`."""
    delivered_events = get_delivered_events(status_messages, "timestamp").where(
        "timestamp IS NOT NULL"
    )
    return delivered_events.groupBy("order_id").agg(
        F.expr("min(timestamp) AS delivered_at")
    )


def find_hot_message_keys(
    messages: DataFrame, schema: Document, fields: Sequence[str]
) -> HotKeyPredicate:
    """Run `find_hot_keys` on fields of raw messages. Only the sampled messages are parsed."""
    return find_hot_keys(
        messages.select("value"),
        fields,
        derive=lambda sample: schema.parse(sample, fields),
    )
