"""Tests for the food job and its producers, using topics populated with synthetic orders."""

import json
from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from tests.archives import at, make_event_json, make_message_rows
from tests.comparing import assert_rows, assert_same_rows
from tierflow.operators.documents import Document
from tierflow.plans.food.events import ACTIONS, ORDERS, RESTAURANT_UPDATES, STATUSES
from tierflow.plans.food.job import FoodJob
from tierflow.plans.food.live import LiveFoodJob
from tierflow.plans.food.models import (
    DELIVERED_STATUS,
    LAYER_BY_TABLE,
    order_items,
    orders,
)
from tierflow.plans.food.publish import CART_SCHEMA, publish_carts, publish_events
from tierflow.sources.topics import MESSAGE_SCHEMA, FolderTopics
from tierflow.sources.warehouse import Warehouse

ORDERED_AT = datetime(2025, 3, 9, 2, 30, 0, 123456)


@pytest.fixture
def topics(tmp_path):
    return FolderTopics(str(tmp_path))


@pytest.fixture
def job(spark, topics):
    return FoodJob(Warehouse.in_scratch(spark, "test", with_catalog=True), topics)


@pytest.fixture
def send(frame, topics):
    def append_messages(feed, *values):
        frame(make_message_rows(values), MESSAGE_SCHEMA).write.mode("append").parquet(
            topics.path(feed.topic)
        )

    return append_messages


def make_cart_line(order_id, line_no, name, quantity, price, fee):
    address = {"street": '1 "Mill"\\Lane\n', "city": None, "zip": "007"}
    return (
        order_id,
        line_no,
        name,
        quantity,
        price,
        "C1",
        "R1",
        "Café",
        None,
        None,
        ORDERED_AT,
        fee,
        "UPI",
        address,
    )


def read_sent_messages(spark, topics, feed):
    messages = spark.read.parquet(topics.path(feed.topic)).orderBy("value").collect()
    return [
        (message.key and message.key.decode(), json.loads(message.value))
        for message in messages
    ]


def test_publishes_cart_as_priced_order(spark, frame, topics):
    first_line = make_cart_line("A", 2, "Tea", 3, 1.005, 2.675)
    lines = [
        make_cart_line("A", 9, None, 1, 0.07, 9.0),
        first_line,
        first_line,
        make_cart_line("A", 5, "Bun", None, 4.0, None),
    ]
    assert (
        publish_carts(
            frame([*lines, make_cart_line("B", 1, "Tea", 1, None, None)], CART_SCHEMA),
            topics,
        )
        == 2
    )
    (key, order), (_, unpriced_order) = read_sent_messages(spark, topics, ORDERS)
    assert key is None
    assert order == {
        "order_id": "A",
        "customer_id": "C1",
        "restaurant_id": "R1",
        "restaurant_name": "Café",
        "timestamp": "2025-03-09T02:30:00.123456",
        "items": [
            {
                "item_id": "ITEM1",
                "name": "Tea",
                "quantity": 3,
                "price": 1.01,
                "total": 3.03,
            },
            {"item_id": "ITEM2", "name": "Bun", "price": 4},
            {"item_id": "ITEM3", "quantity": 1, "price": 0.07, "total": 0.07},
        ],
        "subtotal": 3.1,
        "delivery_fee": 2.68,
        "taxes": 0.16,
        "total_amount": 5.94,
        "delivery_address": {"street": '1 "Mill"\\Lane\n', "zip": "007"},
        "payment_method": "UPI",
    }
    assert (
        unpriced_order["subtotal"],
        unpriced_order["taxes"],
        unpriced_order.get("total_amount"),
    ) == (0, 0, None)


@pytest.mark.parametrize(
    ("key_field", "key"), [("order_id", "A"), (None, None), ("no_such_field", None)]
)
def test_published_action_includes_only_fields_for_its_type(
    spark, frame, topics, key_field, key
):
    complaint = {
        "order_id": "A",
        "action_type": "COMPLAINT",
        "complaint_category": "COLD_FOOD",
    }
    raw_df = frame(
        [
            (
                make_event_json(
                    **complaint, food_rating=1, cancellation_reason="LONG_WAIT"
                ),
            ),
            ("{}",),
        ],
        "value string",
    )
    assert (
        publish_events(ACTIONS.document.parse(raw_df), topics, ACTIONS, key_field) == 1
    )
    assert read_sent_messages(spark, topics, ACTIONS) == [(key, complaint)]


def test_published_carts_are_loaded_into_gold(frame, topics, job):
    lines = [
        make_cart_line("A", 1, "Tea", 2, 1.5, 1.0),
        make_cart_line("A", 2, "Bun", 1, 1.0, 1.0),
    ]
    publish_carts(frame(lines, CART_SCHEMA), topics)
    assert list(job.run(only=["fact_order_items"]).values()) == [1, 1, 2]
    expected = [
        ("A", "ITEM1", "Tea", 1.5, 2, 3.0, ORDERED_AT),
        ("A", "ITEM2", "Bun", 1.0, 1, 1.0, ORDERED_AT),
    ]
    assert_rows(job.read("gold", "fact_order_items"), expected)


def test_malformed_messages_are_retained_as_null_rows(job, send):
    send(
        ORDERS,
        make_event_json(0, order_id="A", items=[]),
        make_event_json(0, order_id="B", items=[None]),
        "not json",
        None,
    )
    job.run()
    assert_rows(
        job.read("gold", "fact_orders").select("order_id"),
        [("A",), ("B",), (None,), (None,)],
    )
    assert_rows(
        job.read("gold", "fact_order_items"),
        [("B", None, None, None, None, None, at(0))],
    )
    assert_rows(job.read("gold", "dim_customers"), [(None, None, None)])


def test_keep_empty_retains_orders_without_items(frame):
    silver_df = orders(
        frame(
            [
                (make_event_json(order_id="A", items=[]),),
                (make_event_json(order_id="B"),),
            ],
            "value string",
        )
    )
    assert_rows(order_items(silver_df), [])
    assert_rows(
        order_items(silver_df, keep_empty=True).select("order_id", "item_id"),
        [("A", None), ("B", None)],
    )


@pytest.mark.parametrize(
    "faulty",
    ["not json", make_event_json(0, taxes="high"), make_event_json(timestamp="soon")],
)
def test_strict_mode_fails_on_malformed_message_and_preserves_silver_table(
    job, send, faulty
):
    job = replace(job, strict=True)
    send(ORDERS, make_event_json(0, order_id="A"))
    job.run(only=["orders"])
    send(ORDERS, faulty)
    with pytest.raises(PySparkException, match="a message is malformed"):
        job.run(only=["orders"])
    assert_rows(job.read("silver", "orders").select("order_id"), [("A",)])


def test_empty_topic_preserves_bronze_table_until_reset(job, send, topics, caplog):
    send(ORDERS, "", None)
    job.run(["bronze"])
    replace(job, topics=replace(topics, published_before=at(0))).run(["bronze"])
    assert "topic orders is empty" in caplog.text
    assert_rows(job.read("bronze", "raw_orders"), [("",), (None,)])
    job.reset_bronze()
    assert job.summary().where("row_count > 0").isEmpty()


def test_large_bronze_file_is_splittable_by_row_group(spark, job, topics):
    messages_df = spark.range(100_000, numPartitions=1).selectExpr(
        "sha2(string(id), 256) AS value"
    )
    topics.write(messages_df, ORDERS.topic)
    job.run(["bronze"])
    files = [
        pq.ParquetFile(path.removeprefix("file:"))
        for path in job.read("bronze", "raw_orders").inputFiles()
    ]
    assert max(file.num_row_groups for file in files) > 1


def test_delivered_status_view_reflects_latest_run(job, send):
    send(
        STATUSES,
        make_event_json(0, order_id="A", status="DELIVERED"),
        make_event_json(0, order_id="B", status="delivered"),
    )
    job.run()
    send(STATUSES, make_event_json(1, order_id="C", status="DELIVERED"))
    job.run()
    assert_rows(
        DELIVERED_STATUS.read(job.warehouse).select("order_id"), [("A",), ("C",)]
    )


def test_rejects_unknown_tables(job):
    with pytest.raises(ValueError, match="unknown tables"):
        job.run(only=["fact_weather"])


def test_orders_are_parsed_once_for_all_downstream_tables(job, send, monkeypatch):
    send(ORDERS, make_event_json(0, order_id="A", items=[{"name": "Tea"}]))
    parse_calls, original_parse = [], Document.parse
    monkeypatch.setattr(
        Document,
        "parse",
        lambda *args: parse_calls.append(args) or original_parse(*args),
    )
    job.run()
    assert job.read("silver", "order_items").count() == len(parse_calls) == 1


def test_live_job_resumes_from_checkpoint_and_matches_full_rebuild(
    spark, job, send, topics, tmp_path
):
    live_job = LiveFoodJob(
        Warehouse(spark, f"{tmp_path}/live"), topics, f"{tmp_path}/checkpoints"
    )
    order = make_event_json(
        0, order_id="A", customer_id="C1", items=[{"name": "Tea"}, {"name": "Bun"}]
    )
    send(ORDERS, order, "not json")
    send(RESTAURANT_UPDATES, make_event_json(9, restaurant_id="R1", rating=4.0))
    live_job.run()
    send(ORDERS, order)
    send(
        RESTAURANT_UPDATES,
        make_event_json(1, restaurant_id="R1", rating=1.0),
        make_event_json(2, restaurant_id="R2"),
    )
    live_job.run(["bronze"])
    live_job.run()
    written_paths = set(Path(live_job.warehouse.root).rglob("*"))
    live_job.run()
    assert set(Path(live_job.warehouse.root).rglob("*")) == written_paths
    job.run()
    for name, layer in LAYER_BY_TABLE.items():
        assert_same_rows(live_job.warehouse.read(layer, name), job.read(layer, name))
