"""Tests for late and duplicate events, using explicit micro-batches with a restart after each batch."""

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException

from tests.archives import at, make_event_json, make_message_rows
from tests.comparing import assert_rows
from tierflow.plans.ride.entities import PAYMENTS, TRIPS
from tierflow.plans.streams import aggregates, earnings, merges
from tierflow.sources.partitioning import (
    HOURS_PER_PARTITION_SETTING,
    IDS_PER_PARTITION_SETTING,
)
from tierflow.sources.tables import Table
from tierflow.sources.topics import MESSAGE_SCHEMA
from tierflow.streaming.replay import Instalments, replay_batches
from tierflow.streaming.sinks import Sink


@pytest.fixture(autouse=True)
def narrow_partitions(setting):
    """Use small partition ranges so that even a few test events span several partitions."""
    setting(HOURS_PER_PARTITION_SETTING, 1)
    setting(IDS_PER_PARTITION_SETTING, 2)


@pytest.fixture
def batches(frame):
    def make_batches(*batch_values):
        return Instalments(
            [
                frame(make_message_rows(batch, 100 * i), MESSAGE_SCHEMA)
                for i, batch in enumerate(batch_values)
            ]
        )

    return make_batches


def test_late_event_merges_two_sessions(batches):
    def make_events(*minutes):
        return [make_event_json(minute, delivery_partner_id="P") for minute in minutes]

    sink_table = replay_batches(
        merges.partner_sessions,
        batches(make_events(10, 70, 70, 200), make_events(40, 231), make_events(0)),
    )
    expected = [
        ("P", at(0), at(70), 5),
        ("P", at(200), at(200), 1),
        ("P", at(231), at(231), 1),
    ]
    assert_rows(sink_table.read(), expected)


def test_late_update_adjusts_valid_to_of_previous_version(batches):
    def make_update(minute, name):
        return make_event_json(minute, restaurant_id="R", restaurant_name=name)

    updates = batches(
        [make_update(0, "a"), make_update(9, "c")],
        [make_update(5, "b")],
        [make_update(9, "corrected"), make_update(None, "x")],
    )
    sink_table = replay_batches(merges.restaurant_history, updates)
    assert_rows(
        sink_table.read().select("restaurant_name", "valid_from", "valid_to"),
        [
            ("a", at(0), at(5)),
            ("b", at(5), at(9)),
            ("corrected", at(9), datetime(9999, 12, 31)),
        ],
    )
    assert sink_table.count() == 3


def test_matches_deliveries_arriving_before_or_after_their_order(batches):
    def make_delivery(minute, order_id):
        return make_event_json(minute, order_id=order_id, status="DELIVERED")

    orders = batches(
        [make_event_json(0, order_id=order_id) for order_id in "ABB"],
        [],
        [make_event_json(0, order_id=order_id) for order_id in "AC"],
    )
    statuses = batches(
        [make_delivery(60, "C"), make_delivery(-1, "A"), make_delivery(5, "unknown")],
        [make_delivery(50, "A"), make_delivery(61, "B")],
        [make_delivery(0, "A")],
    )
    matches_df = (
        replay_batches(merges.match_deliveries, orders, statuses)
        .read()
        .drop("order_timestamp")
    )
    assert_rows(
        matches_df, [("A", at(0), True), ("B", None, False), ("C", at(60), True)]
    )


def test_deduplicates_orders_by_id_keeping_first(batches):
    def make_order(order_id, amount):
        return make_event_json(0, order_id=order_id, total_amount=amount)

    sink_table = replay_batches(
        aggregates.first_orders,
        batches(
            [make_order("A", 9), make_order("A", 1)],
            [make_order("A", 2), make_order("B", 3)],
        ),
    )
    assert_rows(
        sink_table.read().select("order_id", "total_amount"), [("A", 9), ("B", 3)]
    )


def test_late_order_is_counted_once_in_its_event_time_window(batches):
    retried_order = make_event_json(59, order_id="A", total_amount=2)
    orders = batches(
        [retried_order, make_event_json(9000, order_id="B")],
        [retried_order, make_event_json(0, order_id="C", total_amount=1)],
    )
    assert_rows(
        replay_batches(aggregates.hourly_sales, orders).read(),
        [(at(0), None, 2, 3), (at(9000), None, 1, 0)],
    )


def test_late_status_event_updates_only_fields_without_newer_values(batches):
    def make_status_event(minute, status, **fields):
        return make_event_json(minute, order_id="ORD1", status=status, **fields)

    late_event = make_status_event(
        0, "DELIVERED", location={"latitude": 1.0, "longitude": 2.0}
    )
    sink_table = replay_batches(
        merges.order_tracker,
        batches(
            [make_status_event(9, "PICKED_UP", location={"latitude": 3.0})],
            [late_event],
        ),
    )
    assert_rows(
        sink_table.read().drop(*merges.TRACKER_METADATA_COLUMNS),
        [("ORD1", "PICKED_UP", at(9), None, 1, 2, at(0), 7)],
    )


@pytest.mark.parametrize(
    "name",
    [
        "upsert_payments",
        "order_tracker",
        "restaurant_history",
        "match_deliveries",
        "partner_sessions",
    ],
)
def test_rows_read_per_batch_stay_constant_as_history_grows(
    batches, bronze, rows_read, name
):
    job = getattr(merges, name)

    def make_inputs(*hours_by_batch):
        if job is merges.upsert_payments:
            return [
                Instalments(
                    [
                        bronze(PAYMENTS, "payment_id", [(hour,) for hour in hours])
                        for hours in hours_by_batch
                    ]
                )
            ]
        fields = {
            "restaurant_id": "R",
            "delivery_partner_id": "P",
            "status": "DELIVERED",
        }
        events = batches(
            *(
                [
                    make_event_json(60 * hour, order_id=f"ORD{hour}", **fields)
                    for hour in hours
                ]
                for hours in hours_by_batch
            )
        )
        return [events] * (2 if job is merges.match_deliveries else 1)

    read_counts = []
    for history_size in (3, 30):
        rows_read.clear()
        sink_table = replay_batches(
            job, *make_inputs(range(41 - history_size, 41), [41])
        )
        read_counts.append(
            sum(rows_read[-2:] if job is merges.match_deliveries else rows_read)
        )
        assert sink_table.count() == history_size + 1
    assert read_counts[0] == read_counts[1] > 0


@pytest.mark.parametrize("stopped_at", ["totals_payments", "totals_trips", "totals"])
def test_earnings_reflect_corrections_and_refunds_after_failure_recovery(
    spark, bronze, tmp_path, monkeypatch, stopped_at
):
    def run_stream(trips, payments):
        trips = bronze(
            TRIPS, "trip_id changed driver_id trip_status fare_amount", trips
        )
        payments = bronze(
            PAYMENTS, "payment_id changed trip_id payment_status amount", payments
        )
        streams = [
            Instalments([df]).arrive(0, f"{tmp_path}/{i}")
            for i, df in enumerate([trips, payments])
        ]
        sink = Sink(Table(spark, f"{tmp_path}/totals"), f"{tmp_path}/checkpoint")
        earnings.stream_driver_earnings(*streams, sink).awaitTermination()
        return sink.table.read().drop("trip_date")

    def failing_rewrite(table, *args, original_rewrite=Table.rewrite):
        if table.path.endswith(stopped_at):
            raise RuntimeError("stopped")
        original_rewrite(table, *args)

    trips = [(1, at(1), 7, "Completed", 1.005), (2, at(1), 8, "Completed", 5.0)]
    payments = [
        (1, at(1), 1, "Success", 1.0),
        (2, at(1), 2, "Success", 5.0),
        (3, at(1), 3, "Success", 4.0),
    ]
    assert_rows(run_stream(trips, payments), [(7, 1, Decimal("1.01"), 1), (8, 1, 5, 5)])
    trips = [
        (1, at(0), 7, "Ongoing", None),
        (2, at(2), None, "Completed", 6.0),
        (3, None, 7, "Completed", None),
    ]
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(Table, "rewrite", failing_rewrite)
        run_stream(trips, [(1, at(2), 1, "Refunded", 1.0), payments[1]])
    assert_rows(run_stream([], []), [(7, 2, Decimal("1.01"), 4), (None, 1, 6, 5)])
