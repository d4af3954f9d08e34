"""Validation of food messages. The functions take raw topics: `message_id`, `published_at`, `value`."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierflow.functions.sql import (
    array_of,
    first_matching_label,
    is_in,
    literal,
    struct_of,
)
from tierflow.functions.text import is_blank
from tierflow.operators.checks import find_unaccepted_values
from tierflow.operators.documents import Document
from tierflow.plans.food import events
from tierflow.plans.food.publish import TAX_RATE
from tierflow.sources.scratch import materialize

ACCEPTED_VALUES = {
    "payment_method": events.PAYMENT_METHODS,
    "status": events.STAGES,
    "update_type": events.UPDATE_TYPES,
    "action_type": events.ACTION_TYPES,
    "complaint_category": events.COMPLAINT_CATEGORIES,
    "cancellation_reason": events.CANCELLATION_REASONS,
}

# Absolute tolerance for comparing amounts, to allow for rounding to cents.
AMOUNT_TOLERANCE = 0.006

# SQL expressions that recompute each order amount from its stated components.
_ORDER_AMOUNTS = {
    "subtotal": "aggregate(items.total, 0D, (so_far, total) -> so_far + total)",
    "taxes": f"subtotal * {TAX_RATE}D",
    "total_amount": "subtotal + delivery_fee + taxes",
}


def find_unknown_codes(messages: DataFrame, schema: Document) -> DataFrame:
    """Return each value not in `ACCEPTED_VALUES`, with its message count and first publish time."""
    accepted_values = {
        name: values
        for name, values in ACCEPTED_VALUES.items()
        if name in schema.fields
    }
    return (
        find_unaccepted_values(
            schema.parse(messages, list(accepted_values), keep=["published_at"]),
            accepted_values,
            ["published_at"],
        )
        .groupBy("field_name", "bad_value")
        .agg(
            F.expr("count(*) AS messages"),
            F.expr("min(published_at) AS first_published"),
        )
    )


def find_invalid_action_fields(actions: DataFrame) -> DataFrame:
    """Return each field that is `missing`, `unexpected` or `out_of_range` for an action of a known type."""

    def build_field_check(name: str, is_expected: str) -> str:
        error_conditions = {
            "missing": f"{is_expected} AND {name} IS NULL",
            "unexpected": f"NOT {is_expected} AND {name} IS NOT NULL",
        }
        if name in events.RATING_FIELDS:
            error_conditions["out_of_range"] = f"{name} NOT {events.RATING_RANGE}"
        return struct_of(
            field_name=literal(name), problem=first_matching_label(error_conditions)
        )

    field_checks = [
        build_field_check(name, is_expected)
        for name, is_expected in events.ACTION_FIELD_CONDITIONS.items()
    ]
    return (
        events.ACTION_SCHEMA.parse(
            actions,
            ["action_type", *events.ACTION_FIELD_CONDITIONS],
            keep=["message_id"],
        )
        .where(is_in("action_type", events.ACTION_TYPES))
        .selectExpr("message_id", "action_type", f"inline({array_of(field_checks)})")
        .where("problem IS NOT NULL")
    )


def find_amount_mismatches(orders: DataFrame) -> DataFrame:
    """Return each amount that does not reconcile with its stated components. Rules with a null input are skipped."""
    item_rule = struct_of(
        rule_name="'item_total'",
        item_no="position + 1",
        stated="item.total",
        expected="item.quantity * item.price",
    )
    order_rules = [
        struct_of(rule_name=literal(name), item_no=0, stated=name, expected=expected)
        for name, expected in _ORDER_AMOUNTS.items()
    ]
    rules = f"coalesce(transform(items, (item, position) -> {item_rule}), array()) || {array_of(order_rules)}"
    return (
        events.ORDER_SCHEMA.parse(
            orders,
            ["order_id", "items", "delivery_fee", *_ORDER_AMOUNTS],
            keep=["message_id"],
        )
        .selectExpr("message_id", "order_id", f"inline({rules})")
        .where(f"abs(stated - expected) > {AMOUNT_TOLERANCE}")
    )


def split_valid_invalid(
    messages: DataFrame, schema: Document
) -> tuple[DataFrame, DataFrame]:
    """Return the parsed valid messages, and the raw invalid messages with the first matching rejection `reason`."""
    rejection_rules = {
        "empty": is_blank("value"),
        "malformed": "malformed",
        "wrong_type": "wrong_type",
        "missing_id": f"{schema.id_field} IS NULL",
        "bad_timestamp": "timestamp IS NULL",
    }
    validation_results = materialize(
        schema.inspect(messages, keep=["message_id", "value"])
        .selectExpr("*", f"{first_matching_label(rejection_rules)} AS reason")
        .selectExpr(
            "message_id",
            *schema.fields,
            "reason",
            "if(reason IS NULL, NULL, value) AS value",
        ),
        "judged",
    )
    valid_messages = validation_results.where("reason IS NULL").selectExpr(
        "message_id", *schema.fields
    )
    return valid_messages, validation_results.where("reason IS NOT NULL").selectExpr(
        "message_id", "reason", "value"
    )
