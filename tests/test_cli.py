import inspect
import json
from functools import partial
from pathlib import Path

import pytest

from tests.archives import at, make_event_json
from tierflow.cli import REPORTS, main
from tierflow.plans.food.events import RESTAURANT_UPDATE_SCHEMA


@pytest.fixture
def run(spark, capsys):
    """Return a function that runs a command with `--name=value` options in the test session and parses its output."""

    def run_command(*args, **options):
        main(
            [
                *args,
                *(
                    f"--{name.replace('_', '-')}={value}"
                    for name, value in options.items()
                ),
            ]
        )
        return json.loads(capsys.readouterr().out or "null")

    return run_command


def test_loads_csv_files_into_warehouse(run, tmp_path, capsys):
    (tmp_path / "locations").mkdir()
    (tmp_path / "locations" / "a.csv").write_text(
        "location_id,city\n1,Millbrook\n1,Millbrook\n"
    )
    path_options = {"source": tmp_path, "warehouse": tmp_path / "tables"}
    counts = run(
        "ride", **path_options, checkpoints=tmp_path / "ride", schema="gold=marts"
    )
    assert counts == {
        "bronze.locations": 2,
        "silver.locations": 1,
        "marts.dim_locations": 1,
    }
    main(
        [
            "show",
            str(tmp_path / "tables" / "marts" / "dim_locations"),
            "--where=location_id = 1",
        ]
    )
    assert capsys.readouterr().out.count("Millbrook") == 1
    reports = run(
        "ingest",
        "locations",
        **path_options,
        checkpoints=tmp_path / "ingest",
        schema="bronze=raw",
    )
    assert reports == {"locations": {"files_read": 1, "rows_added": 2, "rows_total": 2}}


def test_drift_lists_columns_with_schema_drift(run, tmp_path):
    for drop_no, line in enumerate(["1,2", "1,2.5"]):
        drop_dir = tmp_path / "entity=shops" / f"drop_no={drop_no}"
        drop_dir.mkdir(parents=True)
        (drop_dir / "a.csv").write_text(f"id,size\n{line}\n")
    (column,) = run("drift", str(tmp_path))
    assert (column["drop_no"], column["column_name"], column["data_type"]) == (
        1,
        "size",
        "double",
    )


def test_batch_and_streaming_jobs_consume_published_orders(
    run, small_archive, tmp_path
):
    topics_dir = tmp_path / "topics"
    warehouse_dir = tmp_path / "tables"
    order_count = run(
        "publish", carts=f"{small_archive}/cart_lines.parquet", topic_folders=topics_dir
    )["orders"]
    assert order_count > 0
    assert (
        run("food", "--reset", warehouse=warehouse_dir, topic_folders=topics_dir)[
            "gold.fact_orders"
        ]
        == order_count
    )
    sink_options = {"table": tmp_path / "first", "checkpoint": tmp_path / "checkpoint"}
    assert list(
        run("stream", "first_orders", topic_folders=topics_dir, **sink_options).values()
    ) == [order_count]
    run(
        "report",
        "quality.wrong_order_totals",
        "--strict",
        archive=topics_dir,
        output=tmp_path / "report",
    )
    assert run("expired", str(warehouse_dir / "gold" / "fact_orders")) == []


def test_streams_payments_from_files(spark, run, small_archive, tmp_path):
    source_glob = f"{small_archive}/ride_payments*"
    counts = run(
        "stream-payments",
        records=source_glob,
        table=tmp_path / "table",
        checkpoint=tmp_path / "checkpoint",
    )
    assert list(counts.values()) == [
        spark.read.parquet(source_glob).select("payment_id").distinct().count()
    ]


def test_streams_read_ride_bronze_tables_incrementally(run, tmp_path):
    (tmp_path / "payments").mkdir()
    (tmp_path / "trips").mkdir()
    (tmp_path / "trips" / "a.csv").write_text(f"header\n1{',' * 11}Completed,\n")
    payments_options = {
        "table": tmp_path / "newest",
        "checkpoint": tmp_path / "followed",
    }
    for drop_no in (1, 2):
        (tmp_path / "payments" / f"{drop_no}.csv").write_text(
            f"header\n1,1\n{drop_no},1\n"
        )
        run(
            "ride",
            source=tmp_path,
            warehouse=tmp_path,
            checkpoints=tmp_path / "checkpoints",
            layers="bronze",
        )
        counts = run(
            "stream-payments",
            "--tidy",
            records=tmp_path / "bronze" / "payments",
            **payments_options,
        )
        assert list(counts.values()) == [drop_no]
    earnings_options = {
        "table": tmp_path / "earnings",
        "checkpoint": tmp_path / "earned",
    }
    assert list(
        run("stream-earnings", bronze=tmp_path / "bronze", **earnings_options).values()
    ) == [1]


def test_loads_published_events_into_live_tables(spark, run, frame, tmp_path):
    updates_df = frame([(make_event_json(0, restaurant_id="R1"),)] * 2, "value string")
    RESTAURANT_UPDATE_SCHEMA.parse(updates_df).write.parquet(str(tmp_path / "updates"))
    published_counts = run(
        "publish",
        restaurant_updates=tmp_path / "updates",
        topic_folders=tmp_path / "topics",
    )
    assert published_counts == {"restaurant-updates": 2}
    run(
        "food-live",
        warehouse=tmp_path,
        topic_folders=tmp_path / "topics",
        checkpoints=tmp_path / "checkpoints",
    )
    assert (
        spark.read.parquet(str(tmp_path / "silver" / "restaurant_updates")).count() == 2
    )
    assert (
        sum(result["row_count"] for result in run("check", "food", warehouse=tmp_path))
        == 2
    )


def test_upserts_snapshots_and_validates_arbitrary_table(run, frame, tmp_path):
    table_options = {
        "table": tmp_path / "silver" / "stock",
        "history": tmp_path / "gold" / "stock",
    }
    for batch_id, (minute, expected_versions) in enumerate([(0, 2), (1, 3), (1, 3)]):
        df = frame(
            [("north", 1, at(minute)), ("north", 2, at(0))],
            "shop string, item int, counted timestamp_ntz",
        )
        df.write.parquet(path := f"{tmp_path}/records-{batch_id}")
        counts = run(
            "upsert",
            "--keys",
            "shop",
            "item",
            records=path,
            changed_at="counted",
            **table_options,
        )
        assert list(counts.values()) == [2, expected_versions]
    test_specs = [
        {"layer": "silver", "table": "stock", "columns": columns}
        for columns in (["shop", "item"], ["shop"])
    ]
    (tmp_path / "tests.json").write_text(json.dumps(test_specs))
    with pytest.raises(SystemExit, match="1 of 4 tests failed"):
        run("check", str(tmp_path / "tests.json"), warehouse=tmp_path)


def test_report_writes_parquet_output(spark, run, small_archive, tmp_path):
    run(
        "report",
        "quality.null_values",
        archive=small_archive,
        output=tmp_path / "report",
    )
    assert spark.read.parquet(str(tmp_path / "report")).count() == 51


def test_strict_report_reads_ride_bronze_tables_and_fails_on_findings(run, tmp_path):
    (tmp_path / "trips").mkdir()
    run_report = partial(
        run,
        "report",
        "ride.trips_missed_by_watermark",
        "--strict",
        archive=tmp_path / "bronze",
    )

    def ingest_trip(trip_id, changed_at):
        (tmp_path / "trips" / f"{trip_id}.csv").write_text(
            f"header\n{trip_id}{',' * 12}{changed_at}\n"
        )
        run(
            "ride",
            source=tmp_path,
            warehouse=tmp_path,
            checkpoints=tmp_path / "checkpoints",
            layers="bronze",
        )

    ingest_trip(1, at(5))
    run_report(output=tmp_path / "on time")
    ingest_trip(2, at(0))
    with pytest.raises(SystemExit, match="has findings"):
        run_report(output=tmp_path / "late")


def test_report_accepts_only_declared_settings(spark, run, small_archive, tmp_path):
    run_report = partial(
        run,
        "report",
        "ride.fleet_as_of",
        archive=small_archive,
        output=tmp_path / "fleet",
    )
    with pytest.raises(SystemExit, match="takes the settings"):
        run_report(set="colour=red")
    run_report("--set=first_day=2025-03-09", "--set=weeks=1")
    assert {
        row.as_of for row in spark.read.parquet(str(tmp_path / "fleet")).collect()
    } == {at(0)}


def test_report_raises_on_missing_archive_data(run, tmp_path):
    with pytest.raises(FileNotFoundError, match="order_messages"):
        run("report", "food.sales_cube", archive=tmp_path)


def test_every_report_is_documented_and_takes_spark_and_data_dir():
    docs = (Path(__file__).parents[1] / "docs" / "reports.md").read_text(
        encoding="utf-8"
    )
    for name, report in REPORTS.items():
        assert f"`{name}`" in docs
        assert report.__doc__ and list(inspect.signature(report).parameters)[:2] == [
            "spark",
            "data_dir",
        ]


@pytest.mark.parametrize(
    "arguments", [[], ["food", "--warehouse=w"], ["--conf=no_value", "expired", "t"]]
)
def test_rejects_incomplete_commands(arguments):
    with pytest.raises(SystemExit):
        main(arguments)
