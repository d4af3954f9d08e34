"""Edge case tests for the ride reports, using synthetic data."""

from datetime import date, datetime

import pytest

from tests.archives import at
from tests.comparing import assert_rows
from tierflow.plans.ride import audits, identity, payments, sketches, timeline, trips
from tierflow.plans.ride.entities import (
    CUSTOMERS,
    DRIVERS,
    LOCATIONS,
    PAYMENTS,
    TRIPS,
    VEHICLES,
)


def test_payment_reconciliation_classifies_each_outcome(bronze):
    trips_df = bronze(
        TRIPS, "fare_amount", [(10.0,), (10.0,), (10.0,), (10.0,), (None,), (0.0,)]
    )
    payment_rows = [
        (0, "Success", 5.0),
        (0, "Success", 5.004),
        (1, "Success", 11.0),
        (2, "SUCCESS", 10.0),
    ]
    payment_rows += [(3, "Success", None), (9, "Success", 1.0), (None, "Success", 1.0)]
    reconciled_df = payments.reconcile_payments(
        trips_df, bronze(PAYMENTS, "trip_id payment_status amount", payment_rows)
    )
    outcomes = ["settled", "overpaid", "unpaid", "underpaid", "no_fare", "settled"]
    assert_rows(
        reconciled_df.select("trip_id", "outcome"),
        [*enumerate(outcomes), (9, "no_trip")],
    )


def test_status_duration_starts_at_first_version_with_that_status(bronze):
    statuses = [
        (0, "Pending"),
        (1, "Pending"),
        (2, None),
        (3, "Pending"),
        (5, "Success"),
        (None, "Failed"),
    ]
    history_df = bronze(
        PAYMENTS,
        "payment_id changed payment_status",
        [(1, at(minute), status) for minute, status in statuses],
    )
    assert_rows(
        payments.summarize_status_transitions(history_df),
        [("Pending", "Success", 1, 300, 300)],
    )


def test_watermark_audit_flags_late_trips_as_missing_or_stale(bronze):
    records = [
        (1, at(9), 1),
        (2, None, 1),
        (2, at(3), 2),
        (3, at(9), 2),
        (4, None, 2),
        (5, at(10), 2),
        (1, at(0), 3),
    ]
    missed_df = audits.find_trips_missed_by_watermark(
        bronze(TRIPS, "trip_id changed drop_no", records)
    )
    assert_rows(
        missed_df,
        [
            (2, "stale", None, at(3)),
            (3, "missing", None, at(9)),
            (4, "missing", None, None),
        ],
    )


def test_watermark_audit_scales_to_many_batches(spark):
    # Every tenth batch contains a trip with an older timestamp than the previous batch.
    updated_at_expr = f"TIMESTAMP_NTZ '{at(0)}' + INTERVAL 1 SECOND * if(id % 10 = 9, id - 5, id) AS last_updated_timestamp"
    trips_df = spark.range(10_001).selectExpr(
        "id AS trip_id", updated_at_expr, "int(id) AS drop_no"
    )
    assert_rows(
        audits.find_trips_missed_by_watermark(trips_df).select("trip_id"),
        [(key,) for key in range(9, 10_001, 10)],
    )


def test_upsert_rejects_all_updates_when_stored_timestamp_is_null(bronze):
    records = [
        (1, None, 1),
        (1, at(1), 2),
        (1, at(2), 5),
        (2, at(1), 1),
        (2, at(1), 2),
        (2, at(2), 5),
        (2, None, 5),
    ]
    runs_df = audits.audit_upsert_runs(
        {"vehicles": bronze(VEHICLES, "vehicle_id changed drop_no", records)}
    )
    assert_rows(
        runs_df.drop("entity"),
        [(1, 2, 2, 0, 0, 0, 2), (2, 2, 0, 0, 1, 1, 2), (5, 3, 0, 1, 0, 1, 2)],
    )


def test_identity_resolution_is_transitive_and_ignores_placeholders(bronze):
    contacts = [
        (" A@example.com", None),
        ("a@example.com", "555-0100"),
        (None, "5550100"),
        (" ", "000"),
        ("", "000"),
    ]
    identities_df = identity.resolve_identities(
        bronze(CUSTOMERS, "email phone_number", [*contacts, ("5550100", "n/a")])
    )
    assert_rows(
        identities_df,
        [(0, 0, 3), (1, 0, 3), (2, 0, 3), (3, 3, 1), (4, 4, 1), (5, 5, 1)],
    )


def test_change_log_ignores_phone_number_formatting(bronze):
    versions = [
        (1, at(0), "555-0100", None),
        (1, at(1), "(555) 0100", ""),
        (1, None, "1", "lost"),
    ]
    changes_df = timeline.build_customer_change_log(
        bronze(CUSTOMERS, "customer_id changed phone_number city", versions)
    )
    assert_rows(changes_df, [(1, at(1), "city", None, "")])


def test_fleet_snapshot_includes_change_at_exactly_midnight(bronze):
    drivers_df = bronze(
        DRIVERS,
        "changed vehicle_id driver_rating",
        [(at(0), 0, 4.0), (at(1), 0, None), (None, 0, 1.0)],
    )
    vehicles_df = bronze(VEHICLES, "changed vehicle_type", [(at(1), "Van")])
    fleet_df = timeline.summarize_fleet_by_week(
        drivers_df, vehicles_df, date(2025, 3, 9), weeks=2
    )
    assert_rows(
        fleet_df, [(at(0), None, 1, 1, 4), (datetime(2025, 3, 16), "Van", 2, 1, 4)]
    )


def test_revenue_rollup_groups_unmatched_locations_at_every_level(bronze):
    trip_rows = [
        ("Completed", "A", 1, 5.0),
        ("Completed", "a", 1, None),
        ("completed", "A", 2, 9.0),
    ]
    locations_df = bronze(
        LOCATIONS, "city state country", [("A", "S", "C"), ("A", "other", "other")]
    )
    rollup_df = trips.compute_revenue_rollup(
        bronze(TRIPS, "trip_status start_location customer_id fare_amount", trip_rows),
        locations_df,
    )
    matched = [
        ("city", "C", "S", "A"),
        ("state", "C", "S", None),
        ("country", "C", None, None),
    ]
    unmatched = [(level, None, None, None, 1, 1, 0) for level, *_ in matched]
    assert_rows(
        rollup_df,
        [
            *[(*location, 1, 1, 5) for location in matched],
            *unmatched,
            ("total", None, None, None, 2, 1, 5),
        ],
    )


def test_rider_is_counted_once_per_seven_calendar_day_window(bronze):
    rides = [(1, 0), (1, 0), (2, 0), (1, 6), (3, 7), (None, 8)]
    rows = [*[(customer, at(1440 * day)) for customer, day in rides], (4, None)]
    riders_df = sketches.estimate_active_riders(
        sketches.build_daily_rider_sketches(
            bronze(TRIPS, "customer_id trip_start_time", rows)
        )
    )
    assert_rows(
        riders_df,
        [
            (date(2025, 3, 9), 2, 2),
            (date(2025, 3, 15), 1, 2),
            (date(2025, 3, 16), 1, 2),
        ],
    )


def test_finds_frequent_value_in_high_cardinality_column(spark):
    key_expr = "CASE WHEN id % 100 = 0 THEN -1 WHEN id % 250 = 1 THEN -2 WHEN id % 100 = 2 THEN NULL ELSE id END AS key"
    (result,) = sketches.find_frequent_values(
        spark.range(200_000).selectExpr(key_expr), ["key"]
    ).collect()
    assert tuple(result) == ("key", "-1", 198_000, pytest.approx(2000, abs=990))
