"""Tests that compare each query's output with its reference DuckDB SQL statement."""

import pytest

from tests.comparing import assert_rows, assert_same_rows, run_sql
from tierflow.plans.food import queries as food
from tierflow.plans.food import replays as food_replays
from tierflow.plans.quality import queries as quality
from tierflow.plans.ride import queries as ride
from tierflow.plans.ride import replays as ride_replays
from tierflow.plans.statements import load_statement
from tierflow.plans.streams import queries as streams

# Queries that process each row independently, or share all their keyed operations with a query above.
OTHER_QUERIES = {
    "ride/silver_drivers": ride_replays.silver_drivers,
    "ride/silver_locations": ride_replays.silver_locations,
    "ride/silver_payments": ride_replays.silver_payments,
    "ride/silver_vehicles": ride_replays.silver_vehicles,
    "ride/silver_trips": ride_replays.silver_trips,
    "ride/dim_customers": ride_replays.dim_customers,
    "ride/dim_drivers": ride_replays.dim_drivers,
    "ride/dim_locations": ride_replays.dim_locations,
    "ride/dim_vehicles": ride_replays.dim_vehicles,
    "ride/fact_trips": ride_replays.fact_trips,
    "ride/history_chains": ride_replays.history_chains,
    "food/bronze_drain": food_replays.bronze_drain,
    "food/silver_orders": food_replays.silver_orders,
    "food/silver_order_items": food_replays.silver_order_items,
    "food/silver_delivery_status": food_replays.silver_delivery_status,
    "food/silver_restaurant_updates": food_replays.silver_restaurant_updates,
    "food/silver_customer_actions": food_replays.silver_customer_actions,
    "food/dim_customers": food_replays.dim_customers,
    "food/fact_orders": food_replays.fact_orders,
    "food/fact_order_items": food_replays.fact_order_items,
    "food/fact_delivery_status": food_replays.fact_delivery_status,
    "food/fact_customer_actions": food_replays.fact_customer_actions,
    "food/delivered_status_view": food_replays.delivered_status_view,
    "food/order_event_log": food.order_event_log,
    "quality/null_values": quality.null_values,
    "quality/unknown_codes": quality.unknown_codes,
    "quality/action_field_problems": quality.action_field_problems,
    "quality/wrong_order_totals": quality.wrong_order_totals,
    "quality/message_quarantine": quality.message_quarantine,
    "streams/hourly_sales": streams.hourly_sales,
    "streams/complaint_windows": streams.complaint_windows,
}

UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


@pytest.fixture(scope="module")
def archives(small_archive, rough_archive, empty_archive):
    return {"small": small_archive, "rough": rough_archive, "empty": empty_archive}


def test_cleanup_and_drop_retain_only_current_rows(spark, small_archive):
    report_df = food_replays.freed_storage(spark, small_archive)
    assert_same_rows(
        report_df.drop("freed_bytes"),
        run_sql(load_statement("food/freed_storage"), small_archive),
    )
    assert_rows(
        report_df.where("(freed_bytes > 0) != (stage = 'cleaned' OR layer = 'bronze')"),
        [],
    )


def test_published_orders_match_reference_sql(spark, small_archive):
    published_df = food_replays.published_orders(spark, small_archive).drop("value")
    assert_same_rows(
        published_df, run_sql(load_statement("food/published_orders"), small_archive)
    )
