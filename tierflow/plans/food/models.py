"""Silver and gold food delivery models, each defined as a transformation of a single source table.

Silver keeps a row for every message, including malformed and duplicate ones, and never modifies values.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tierflow.operators.dedup import latest_per_key
from tierflow.operators.documents import Document
from tierflow.plans.food.events import (
    ACTIONS,
    FEEDS,
    ORDERS,
    RESTAURANT_UPDATES,
    STATUSES,
)
from tierflow.sources.warehouse import Description, Warehouse

# Gold table columns, in the order that downstream consumers expect.
GOLD_COLUMNS = {
    "dim_restaurant": (
        "restaurant_id",
        "restaurant_name",
        "average_prep_time_minutes",
        "rating",
        "total_reviews",
        "is_accepting_orders",
        "update_type",
        "update_timestamp",
    ),
    "fact_orders": (
        "order_id",
        "customer_id",
        "restaurant_id",
        "city",
        "cuisine_type",
        "total_amount",
        "subtotal",
        "taxes",
        "delivery_fee",
        "order_timestamp",
        "payment_method",
    ),
    "fact_order_items": (
        "order_id",
        "item_id",
        "item_name",
        "price",
        "quantity",
        "total",
        "order_timestamp",
    ),
    "fact_delivery_status": (
        "order_id",
        "delivery_partner_id",
        "delivery_partner_name",
        "status",
        "status_timestamp",
        "latitude",
        "longitude",
        "estimated_delivery_minutes",
    ),
    "fact_customer_actions": (
        "order_id",
        "customer_id",
        "action_type",
        "action_timestamp",
        "food_rating",
        "delivery_rating",
        "complaint_category",
        "cancellation_reason",
    ),
}


def orders(raw: DataFrame) -> DataFrame:
    """One row per order message, with a flat address and nested items."""
    address_exprs = [
        f"delivery_address.{field} AS delivery_{field}"
        for field in ("street", "city", "zip")
    ]
    return _flatten_document(
        raw,
        ORDERS.document,
        "timestamp AS order_timestamp",
        "date(timestamp) AS order_date",
        *address_exprs,
    )


def order_items(silver_orders: DataFrame, keep_empty: bool = False) -> DataFrame:
    """One row per line of an order message, with the order's time and restaurant.

    Built from the silver orders table so that each message is parsed only once. With `keep_empty`, a message
    without line items produces one row with null item columns.
    """
    restaurant_columns = ["restaurant_id", "restaurant_name", "cuisine_type", "city"]
    explode_expr = f"{'inline_outer' if keep_empty else 'inline'}(items) AS (item_id, item_name, quantity, price, item_total)"
    return silver_orders.selectExpr(
        "order_id", "order_timestamp", "order_date", *restaurant_columns, explode_expr
    )


def delivery_status(raw: DataFrame) -> DataFrame:
    """One row per courier report, with flat coordinates."""
    return _flatten_document(
        raw, STATUSES.document, "timestamp AS status_timestamp", "location.*"
    )


def restaurant_updates(raw: DataFrame) -> DataFrame:
    """One row per restaurant update, superseded ones included."""
    return _flatten_document(
        raw, RESTAURANT_UPDATES.document, "timestamp AS update_timestamp"
    )


def customer_actions(raw: DataFrame) -> DataFrame:
    """One row per rating, review, complaint or cancellation."""
    return _flatten_document(raw, ACTIONS.document, "timestamp AS action_timestamp")


def dim_customers(silver_orders: DataFrame) -> DataFrame:
    """Every city and zip that a customer has ordered to; a customer with two addresses has two rows."""
    return silver_orders.select(
        "customer_id", "delivery_city", "delivery_zip"
    ).distinct()


def dim_restaurant(updates: DataFrame) -> DataFrame:
    """Each restaurant as its latest update describes it."""
    return latest_per_key(
        updates.selectExpr(*GOLD_COLUMNS["dim_restaurant"]),
        ["restaurant_id"],
        ["update_timestamp"],
    )


def fact_orders(silver_orders: DataFrame) -> DataFrame:
    """Keys, stated amounts, time and payment method of every order message."""
    return silver_orders.selectExpr(*GOLD_COLUMNS["fact_orders"])


def fact_order_items(silver_orders: DataFrame) -> DataFrame:
    """Every order line with its stated price and total."""
    line_items = silver_orders.selectExpr(
        "*", "inline(items) AS (item_id, item_name, quantity, price, total)"
    )
    return line_items.selectExpr(*GOLD_COLUMNS["fact_order_items"])


def fact_delivery_status(reports: DataFrame) -> DataFrame:
    """Every courier report with its time, position and estimate."""
    return reports.selectExpr(*GOLD_COLUMNS["fact_delivery_status"])


def fact_customer_actions(actions: DataFrame) -> DataFrame:
    """Every customer action with its ratings, complaint category or cancellation reason."""
    return actions.selectExpr(*GOLD_COLUMNS["fact_customer_actions"])


def _flatten_document(
    raw: DataFrame, schema: Document, *derived_exprs: str
) -> DataFrame:
    """Parse raw messages, replacing the timestamp and struct fields with `derived_exprs`."""
    passthrough_columns = [
        name
        for name, dtype in schema.fields.items()
        if name != "timestamp" and not dtype.startswith("struct")
    ]
    return schema.parse(raw).selectExpr(*passthrough_columns, *derived_exprs)


@dataclass(frozen=True)
class Model:
    """A table built from the table `source` and named after its `build` function.

    A model with a `key` deduplicates rows within each key, and can be reapplied to its own output plus new rows.
    """

    build: Callable[[DataFrame], DataFrame]
    source: str
    key: str | None = None

    @property
    def name(self) -> str:
        return self.build.__name__

    @property
    def description(self) -> Description:
        return Description((self.build.__doc__ or "").partition("\n")[0])


@dataclass(frozen=True)
class View:
    """A view of the gold table `source` filtered by `condition`. It is not materialized, so it reflects every rebuild."""

    name: str
    source: str
    condition: str

    def define(self, warehouse: Warehouse) -> None:
        source = warehouse.catalog_name("gold", self.source)
        warehouse.create_view(
            "gold", self.name, f"SELECT * FROM {source} WHERE {self.condition}"
        )

    def read(self, warehouse: Warehouse) -> DataFrame:
        return warehouse.spark.table(warehouse.catalog_name("gold", self.name))


SILVER_MODELS = (
    Model(orders, ORDERS.bronze_table),
    Model(order_items, "orders"),
    Model(delivery_status, STATUSES.bronze_table),
    Model(restaurant_updates, RESTAURANT_UPDATES.bronze_table),
    Model(customer_actions, ACTIONS.bronze_table),
)
GOLD_MODELS = (
    Model(dim_customers, "orders", key="customer_id"),
    Model(dim_restaurant, "restaurant_updates", key="restaurant_id"),
    Model(fact_orders, "orders"),
    Model(fact_order_items, "orders"),
    Model(fact_delivery_status, "delivery_status"),
    Model(fact_customer_actions, "customer_actions"),
)

DELIVERED_STATUS = View(
    "delivered_status", "fact_delivery_status", "status = 'DELIVERED'"
)
GOLD_VIEWS = (DELIVERED_STATUS,)

LAYER_BY_TABLE = {
    **{feed.bronze_table: "bronze" for feed in FEEDS},
    **{model.name: "silver" for model in SILVER_MODELS},
    **{model.name: "gold" for model in GOLD_MODELS},
}


def get_downstream_models(source: str) -> list[Model]:
    """Return the models that read directly from the table `source`."""
    return [model for model in (*SILVER_MODELS, *GOLD_MODELS) if model.source == source]
