"""Tests for customer data erasure. All email addresses are synthetic."""

from datetime import datetime
from itertools import count

import pyarrow.parquet as pq
import pytest

from tests.comparing import assert_rows
from tierflow import frames
from tierflow.plans.ride.entities import CUSTOMERS, PAYMENTS, TRIPS
from tierflow.plans.ride.erasure import CustomerErasureJob
from tierflow.sources.versions import VersionPointer
from tierflow.sources.warehouse import Warehouse

EXPECTED_REPORT = [
    *(
        (2, 7, layer, entity, 2)
        for layer in ("bronze", "gold")
        for entity in ("customers", "trips")
    ),
    *((2, 7, "silver", entity, 1) for entity in ("customers", "trips")),
]


@pytest.fixture
def deliver(bronze, frame):
    """Apply a data drop that updates customers 7 and 8 and one trip each. Drop 2 requests erasure of customer 7."""

    def apply_drop(job: CustomerErasureJob, drop_no: int) -> list[str]:
        updated_at = datetime(2025, 3, drop_no)
        bronze_dfs = {
            "customers": bronze(
                CUSTOMERS,
                "customer_id email changed",
                [(7, "gone@a.test", updated_at), (8, "kept", updated_at)],
            ),
            "trips": bronze(
                TRIPS, "customer_id changed", [(7, updated_at), (8, updated_at)]
            ),
            "payments": bronze(PAYMENTS, "", []),
        }
        requests_df = frame(
            [(7,), (7,), (None,), (99,)] if drop_no == 2 else [], "customer_id long"
        )
        return job.apply(bronze_dfs, requests_df, drop_no)

    return apply_drop


def find_files_with_erased_values(root) -> list[str]:
    def has_erased_value(row: dict) -> bool:
        return (
            row.get("email") == "gone@a.test"
            or "trip_id" in row
            and row["customer_id"] == 7
        )

    files = map(str, root.rglob("*.parquet"))
    return [
        path
        for path in files
        if any(map(has_erased_value, pq.ParquetFile(path).read().to_pylist()))
    ]


def test_erased_values_are_purged_and_not_restored_by_later_drops(
    spark, deliver, tmp_path
):
    job = CustomerErasureJob(Warehouse(spark, str(tmp_path)))
    assert [deliver(job, drop_no) for drop_no in (1, 2, 2, 3)] == [[]] * 4
    assert find_files_with_erased_values(tmp_path) == []
    assert_rows(
        job.report(),
        [
            *EXPECTED_REPORT,
            *((3, 7, layer, entity, 1) for _, _, layer, entity, _ in EXPECTED_REPORT),
        ],
    )
    history_df = job.warehouse.read("gold", "dim_customers").selectExpr(
        "customer_id", "email", "day(valid_to)"
    )
    assert_rows(
        history_df,
        [
            (*customer, day)
            for customer in ((7, None), (8, "kept"))
            for day in (2, 3, 31)
        ],
    )


@pytest.mark.parametrize(
    ("table", "nth_write"), [("erasure_report", 1), ("fact_trips", 2)]
)
def test_retry_completes_interrupted_erasure_without_double_counting(
    spark, deliver, tmp_path, monkeypatch, table, nth_write
):
    job = CustomerErasureJob(Warehouse(spark, str(tmp_path)))
    original_publish = VersionPointer.publish
    write_counter = count(1)
    deliver(job, 1)

    def fail_on_nth_publish(pointer: VersionPointer, value: dict) -> None:
        if (
            pointer._folder.endswith(f"{table}/versions")
            and next(write_counter) == nth_write
        ):
            raise OSError("stopped")
        original_publish(pointer, value)

    monkeypatch.setattr(VersionPointer, "publish", fail_on_nth_publish)
    with pytest.raises(OSError, match="stopped"):
        deliver(job, 2)
    assert deliver(job, 2) == find_files_with_erased_values(tmp_path) == []
    assert_rows(job.report(), EXPECTED_REPORT)


def test_stale_files_from_another_run_are_reported_but_not_deleted(
    spark, deliver, tmp_path
):
    deliver(CustomerErasureJob(Warehouse(spark, str(tmp_path))), 1)
    reported_paths = deliver(CustomerErasureJob(Warehouse(spark, str(tmp_path))), 2)
    stale_files = find_files_with_erased_values(tmp_path)
    assert len(stale_files) == len(reported_paths) == 6 and all(
        f"file:{path}".startswith(tuple(reported_paths)) for path in stale_files
    )


@pytest.mark.parametrize(("broadcast_bytes", "shuffled"), [(1000, 4), (0, 16)])
def test_erasure_shuffles_only_when_ids_exceed_broadcast_threshold(
    spark, deliver, tmp_path, monkeypatch, rows_shuffled, broadcast_bytes, shuffled
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", broadcast_bytes)
    assert (
        deliver(CustomerErasureJob(Warehouse(spark, str(tmp_path))), 2)
        == find_files_with_erased_values(tmp_path)
        == []
    )
    # The total includes the four input records, which are shuffled when loaded into silver.
    assert sum(rows_shuffled) == shuffled
