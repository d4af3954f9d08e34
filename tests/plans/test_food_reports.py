"""Edge case tests for the food reports and data quality checks, using synthetic data."""

from datetime import date
from decimal import Decimal

from tests.archives import at, make_event_json
from tests.comparing import assert_rows
from tierflow.plans.food import deliveries, sales
from tierflow.plans.food.events import ORDER_SCHEMA
from tierflow.plans.quality import arrivals, messages
from tierflow.sources.topics import MESSAGE_SCHEMA


def test_rolling_sales_include_days_without_orders(topic):
    orders = [
        make_event_json(
            1440 * day, order_id=str(day), restaurant_id="R", total_amount=0.1
        )
        for day in (0, 0, 8)
    ]
    sales_df = sales.compute_rolling_sales(topic(orders)).select(
        "order_date", "orders", "gross_sales_7d"
    )
    assert_rows(
        sales_df,
        [
            (date(2025, 3, 9 + day), int(day in (0, 8)), 0 if day == 7 else 0.1)
            for day in range(9)
        ],
    )


def test_tied_customers_get_equal_rfm_scores(topic):
    purchases = [
        ("A", 0, 1.005),
        ("B", 0, 1.01),
        ("C", 1440, 5),
        ("C", 0, None),
        (None, 9000, 9),
    ]
    orders = [
        make_event_json(minute, order_id=i, customer_id=customer, total_amount=amount)
        for i, (customer, minute, amount) in enumerate(purchases)
    ]
    lowest_scores = [(customer, 1, 1, Decimal("1.01"), 1, 1, 1) for customer in "AB"]
    assert_rows(
        sales.compute_rfm_scores(topic(orders)),
        [*lowest_scores, ("C", 0, 2, Decimal(5), 4, 4, 4)],
    )


def test_percentiles_use_first_delivery_only_if_after_order_time(topic):
    orders = [make_event_json(10, order_id=order_id) for order_id in "AABCD"]
    delivery_events = [
        ("A", 40),
        ("A", 70),
        ("B", 10),
        ("B", 50),
        ("C", None),
        ("unknown", 20),
    ]
    statuses = [
        make_event_json(minute, order_id=order_id, status="DELIVERED")
        for order_id, minute in delivery_events
    ]
    assert_rows(
        deliveries.compute_duration_percentiles(topic(orders), topic(statuses)),
        [(None, 1, 30, 30, 30)],
    )


def test_event_is_out_of_order_only_if_newer_event_was_published_earlier(frame):
    timings = [(0, 0), (0, -0.5), (1, 0), (2, -1), (2, None), (3, 4)]
    rows = [
        (i, at(publish_minute), make_event_json(event_minute))
        for i, (publish_minute, event_minute) in enumerate(timings)
    ]
    lateness_df = arrivals.summarize_lateness(
        {"orders": frame(rows, MESSAGE_SCHEMA)}
    ).drop("table_name")
    assert_rows(
        lateness_df,
        [
            ("minute", 2, 0, 30),
            ("hour", 2, 1, 180),
            ("unknown", 1, 0, None),
            ("early", 1, 0, -60),
        ],
    )


def test_inactive_or_empty_topic_has_ongoing_gap(frame):
    publish_minutes = {"busy": [0, 60, 200], "dead": [0, 100], "empty": []}
    topics = {
        name: frame([(0, at(minute), "") for minute in minutes], MESSAGE_SCHEMA)
        for name, minutes in publish_minutes.items()
    }
    expected = [
        ("busy", at(60), at(200), False, 140),
        ("dead", at(0), at(100), False, 100),
    ]
    expected += [
        ("dead", at(100), at(200), True, 100),
        ("empty", None, at(200), True, None),
    ]
    assert_rows(arrivals.find_message_gaps(topics), expected)
    expected_as_of = [
        ("dead", at(0), at(70), True, 70),
        ("empty", None, at(70), True, None),
    ]
    assert_rows(arrivals.find_message_gaps(topics, as_of=at(70)), expected_as_of)


def test_retry_counts_include_missing_timestamps_and_exclude_malformed_messages(topic):
    retries_df = arrivals.summarize_retries(
        {"orders": topic([make_event_json(order_id="A"), " ", "timeout"] * 2)}
    )
    assert_rows(retries_df.drop("publish_date"), [("orders", 1, 1, 1, 180)])


def test_missing_amount_skips_only_dependent_rules(topic):
    orders = [
        make_event_json(
            items=[None, {"quantity": 2, "price": 3, "total": 7}],
            subtotal=100,
            taxes=5.005,
            total_amount=1,
        ),
        make_event_json(
            items=[], subtotal=20, taxes=2, delivery_fee=1, total_amount=23
        ),
    ]
    mismatches_df = messages.find_amount_mismatches(topic(orders)).drop("order_id")
    assert_rows(
        mismatches_df,
        [(0, "item_total", 2, 7, 6), (1, "subtotal", 0, 20, 0), (1, "taxes", 0, 2, 1)],
    )


def test_each_message_is_valid_or_rejected_with_first_failure_reason(topic):
    values = [
        make_event_json(0, order_id=7, note=[]),
        " \n",
        "[]",
        make_event_json(items=[1]),
        make_event_json(),
        make_event_json(order_id="A"),
    ]
    valid_df, invalid_df = messages.split_valid_invalid(topic(values), ORDER_SCHEMA)
    assert_rows(valid_df.select("message_id", "order_id"), [(0, "7")])
    reasons = [
        "empty",
        "malformed",
        "wrong_type",
        "missing_id",
        "bad_timestamp",
        "empty",
        "malformed",
    ]
    assert_rows(invalid_df.select("message_id", "reason"), enumerate(reasons, 1))
