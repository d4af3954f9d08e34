"""Run the ride and food jobs, their streams and their reports."""

import inspect
import json
import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from dataclasses import asdict, replace
from datetime import date, datetime, timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tierflow.operators import stored
from tierflow.plans.food import queries as food_queries
from tierflow.plans.food import replays as food_replays
from tierflow.plans.food.events import (
    ACTIONS,
    FEEDS,
    ORDERS,
    RESTAURANT_UPDATES,
    STATUSES,
)
from tierflow.plans.food.job import FoodJob
from tierflow.plans.food.live import LiveFoodJob
from tierflow.plans.food.publish import publish_all
from tierflow.plans.models import queries as model_queries
from tierflow.plans.quality import queries as quality_queries
from tierflow.plans.quality.csv_lines import type_drift
from tierflow.plans.quality.stored_models import (
    FOOD_TESTS,
    RIDE_TESTS,
    ModelTest,
    run_tests,
)
from tierflow.plans.ride import queries as ride_queries
from tierflow.plans.ride import replays as ride_replays
from tierflow.plans.ride.entities import ENTITIES, PAYMENTS, TRIPS
from tierflow.plans.ride.job import ColumnTypes, RideJob
from tierflow.plans.ride.withdrawal import roll_back_drop
from tierflow.plans.streams import aggregates, earnings, merges
from tierflow.plans.streams import queries as stream_queries
from tierflow.session import build_session
from tierflow.sources.csv_files import CsvLayout
from tierflow.sources.streamed import DropTable, create_file_stream_reader
from tierflow.sources.tables import Table
from tierflow.sources.topics import FolderTopics, KafkaTopics, Topics
from tierflow.sources.warehouse import LAYERS, Warehouse, read_stored
from tierflow.streaming.ingest import ingest_folders
from tierflow.streaming.sinks import Sink

Command = Callable[[SparkSession, Namespace], object]

_REPORT_MODULES = (
    ride_queries,
    ride_replays,
    food_queries,
    food_replays,
    quality_queries,
    stream_queries,
    model_queries,
)

# The public functions of those modules, which all take a session and an archive folder, as `<package>.<function>`.
REPORTS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    f"{module.__name__.split('.')[-2]}.{name}": function
    for module in _REPORT_MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

# The streaming jobs that read topics, with the feeds that each takes.
TOPIC_STREAMS = {
    "first_orders": (aggregates.first_orders, [ORDERS]),
    "hourly_sales": (aggregates.hourly_sales, [ORDERS]),
    "complaint_windows": (aggregates.complaint_windows, [ACTIONS]),
    "order_tracker": (merges.order_tracker, [STATUSES]),
    "restaurant_history": (merges.restaurant_history, [RESTAURANT_UPDATES]),
    "match_deliveries": (merges.match_deliveries, [ORDERS, STATUSES]),
    "partner_sessions": (merges.partner_sessions, [STATUSES]),
}


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command and print its outcome as JSON."""
    options = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tierflow").setLevel(logging.INFO)
    outcome = options.command(
        build_session(options.master, dict(options.conf)), options
    )
    if outcome is not None:
        print(json.dumps(outcome, indent=2))


def ride(spark: SparkSession, options: Namespace) -> dict[str, int]:
    """Bring the ride tables up to date with the CSV files that have arrived."""
    job = RideJob(
        _build_warehouse(spark, options),
        options.source,
        options.checkpoints,
        entities=[entity for entity in ENTITIES if entity.name in options.entities],
        layout=options.layout,
        column_types=options.types,
        lookback=timedelta(hours=options.lookback_hours),
    )
    return job.run(options.layers)


def withdraw(spark: SparkSession, options: Namespace) -> None:
    """Take a bad delivery out of the ride tables, and show the gold versions that this changes."""
    roll_back_drop(
        _build_warehouse(spark, options),
        options.drop_no,
        lookback=timedelta(hours=options.lookback_hours),
    ).show()


def ingest(spark: SparkSession, options: Namespace) -> dict[str, dict]:
    """Append the new CSV files of any folders to bronze tables with inferred types."""
    reports = ingest_folders(
        _build_warehouse(spark, options),
        options.source,
        options.checkpoints,
        options.entities,
    )
    return {entity: asdict(report) for entity, report in reports.items()}


def food(spark: SparkSession, options: Namespace) -> dict[str, int]:
    """Drain the food topics and rebuild the silver and gold tables."""
    job = FoodJob(
        _build_warehouse(spark, options), _build_topics(options), strict=options.strict
    )
    job = replace(
        job,
        feeds={**job.feeds, **dict(options.feed)},
        row_group_bytes=options.row_group_bytes,
    )
    if options.reset:
        job.reset_bronze()
    return job.run(options.layers, options.only)


def food_live(spark: SparkSession, options: Namespace) -> None:
    """Carry only the new messages of the food topics through bronze, silver and gold."""
    LiveFoodJob(
        _build_warehouse(spark, options), _build_topics(options), options.checkpoints
    ).run(options.layers)


def publish(spark: SparkSession, options: Namespace) -> dict[str, int]:
    """Send priced carts, courier reports, restaurant updates and customer actions to their topics."""
    paths = [
        options.carts,
        options.statuses,
        options.restaurant_updates,
        options.actions,
    ]
    records = {
        feed.topic: spark.read.parquet(path) for feed, path in zip(FEEDS, paths) if path
    }
    return publish_all(records, _build_topics(options), dict(options.key))


def upsert(spark: SparkSession, options: Namespace) -> dict[str, int]:
    """Merge Parquet records into any table by key and time of change, and optionally snapshot it."""
    tables = [Table(spark, path) for path in (options.table, options.history) if path]
    stored.upsert(
        tables[0], spark.read.parquet(options.records), options.keys, options.changed_at
    )
    if options.history:
        stored.snapshot(tables[1], tables[0], options.keys, options.changed_at)
    return {table.path: table.count() for table in tables}


def check(spark: SparkSession, options: Namespace) -> None:
    """Run unique and not-null tests on the stored tables of a warehouse, and fail if any does."""
    tests = {"ride": RIDE_TESTS, "food": FOOD_TESTS}.get(options.tests)
    tests = tests or [
        ModelTest(**declared)
        for declared in json.loads(Path(options.tests).read_text())
    ]
    results = [
        result.asDict()
        for result in run_tests(_build_warehouse(spark, options), tests).collect()
    ]
    print(json.dumps(results, indent=2))
    if failed := sum(not result["passed"] for result in results):
        raise SystemExit(f"{failed} of {len(results)} tests failed")


def stream(spark: SparkSession, options: Namespace) -> dict[str, int]:
    """Keep a table current from the food topics."""
    job, feeds = TOPIC_STREAMS[options.job]
    sink = _build_sink(spark, options)
    job(
        *[_build_topics(options).stream(spark, feed.topic) for feed in feeds], sink
    ).awaitTermination()
    return {sink.table.path: sink.table.count()}


def stream_payments(spark: SparkSession, options: Namespace) -> dict[str, int]:
    """Keep the newest record of each payment from the ride job's bronze table, or from any folder like it."""
    sink = _build_sink(spark, options)
    records = (
        create_file_stream_reader(spark)
        .schema(PAYMENTS.bronze_schema)
        .parquet(options.records)
    )
    merges.upsert_payments(records, sink).awaitTermination()
    return {sink.table.path: sink.table.count()}


def stream_earnings(spark: SparkSession, options: Namespace) -> dict[str, int]:
    """Keep each driver's daily trips, fares and payments current from the ride job's bronze tables."""
    sink = _build_sink(spark, options)
    streams = [
        DropTable(spark, f"{options.bronze}/{of.name}").follow(of.bronze_schema)
        for of in (TRIPS, PAYMENTS)
    ]
    earnings.stream_driver_earnings(*streams, sink).awaitTermination()
    return {sink.table.path: sink.table.count()}


def report(spark: SparkSession, options: Namespace) -> None:
    """Run a report, data test, model or replay over an archive folder."""
    result = REPORTS[options.name](
        spark, options.archive, **_parse_report_settings(options)
    )
    if options.output:
        result.write.parquet(options.output)
        result = spark.read.parquet(options.output)
    else:
        result.show()
    if (
        options.strict
        and not (
            result.where("NOT passed") if "passed" in result.columns else result
        ).isEmpty()
    ):
        raise SystemExit(f"{options.name} has findings")


def drift(spark: SparkSession, options: Namespace) -> list[dict]:
    """List the columns of CSV drops whose name or inferred type differs from the entity's first drop."""
    changed = type_drift(spark, options.drops).where("changed").drop("changed")
    return [
        column.asDict()
        for column in changed.orderBy("entity", "drop_no", "column_no").collect()
    ]


def show(spark: SparkSession, options: Namespace) -> None:
    """Show current rows of a stored table."""
    if (rows := read_stored(spark, options.table)) is None:
        raise SystemExit(f"no table at {options.table}")
    rows.where(options.where).show()


def expired(spark: SparkSession, options: Namespace) -> list[str]:
    """List the paths of a table that a retention job may remove once older readers have finished."""
    return Table(spark, options.table).expired_paths()


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tierflow", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    parser.add_argument(
        "--conf",
        type=_pair,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a Spark setting",
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        run: Command, *shared: Callable[[ArgumentParser], None]
    ) -> Callable[..., object]:
        arguments = commands.add_parser(
            run.__name__.replace("_", "-"), help=run.__doc__, description=run.__doc__
        )
        arguments.set_defaults(command=run)
        for add_shared in shared:
            add_shared(arguments)
        return arguments.add_argument

    entities = [entity.name for entity in ENTITIES]
    add = command(ride, _warehouse_arguments, _csv_arguments)
    add("--layers", nargs="+", choices=LAYERS, default=LAYERS)
    add("--entities", nargs="+", choices=entities, default=entities)
    add(
        "--layout",
        type=CsvLayout,
        choices=CsvLayout,
        default=CsvLayout.LINES,
        help="how the files are written",
    )
    add(
        "--types",
        type=ColumnTypes,
        choices=ColumnTypes,
        default=ColumnTypes.DECLARED,
        help="the bronze column types",
    )
    add("--lookback-hours", type=float, default=0, help="how late a trip record may be")

    add = command(withdraw, _warehouse_arguments)
    add("drop_no", type=int)
    add(
        "--lookback-hours",
        type=float,
        default=0,
        help="the lookback that the job runs with",
    )

    add = command(ingest, _warehouse_arguments, _csv_arguments)
    add("entities", nargs="+", help="the folders below the source")

    add = command(food, _warehouse_arguments, _topic_arguments)
    add("--layers", nargs="+", choices=LAYERS, default=LAYERS)
    add(
        "--only",
        nargs="+",
        metavar="TABLE",
        help="build only these tables and their sources",
    )
    add(
        "--feed",
        type=_pair,
        action="append",
        default=[],
        metavar="TABLE=TOPIC",
        help="the topic of a bronze table",
    )
    add("--reset", action="store_true", help="drop the bronze tables first")
    add(
        "--strict",
        action="store_true",
        help="fail at a faulty message instead of storing nulls",
    )
    add(
        "--row-group-bytes",
        type=int,
        default=FoodJob.row_group_bytes,
        help="how much bronze one task parses",
    )

    add = command(food_live, _warehouse_arguments, _topic_arguments)
    add("--checkpoints", required=True, help="remembers how far each table has got")
    add("--layers", nargs="+", choices=LAYERS, default=LAYERS)

    add = command(publish, _topic_arguments)
    add("--carts", help="Parquet with one row per cart line")
    for events in ("--statuses", "--restaurant-updates", "--actions"):
        add(events, help="Parquet with one typed record per message")
    add(
        "--key",
        type=_pair,
        action="append",
        default=[],
        metavar="TOPIC=FIELD",
        help="the key of a topic's events",
    )

    add = command(upsert)
    add("--records", required=True, help="Parquet with the new records")
    add("--table", required=True, help="the folder of the current table")
    add("--history", help="the folder of its type-2 history")
    add("--keys", nargs="+", required=True)
    add(
        "--changed-at", required=True, help="the column that says when a record changed"
    )

    add = command(check, _warehouse_arguments)
    add(
        "tests",
        help="ride, food, or a JSON file that lists a layer, table, columns and kinds for each test",
    )

    add = command(stream, _topic_arguments, _sink_arguments)
    add("job", choices=TOPIC_STREAMS)

    add = command(stream_payments, _sink_arguments)
    add("--records", required=True, help="the folder in which the files arrive")

    add = command(stream_earnings, _sink_arguments)
    add("--bronze", required=True, help="the folder that holds the bronze tables")

    add = command(report)
    add("name", choices=sorted(REPORTS), metavar="name", help="one of: %(choices)s")
    add(
        "--archive",
        required=True,
        help="an archive, a warehouse's bronze folder or a folder of topics",
    )
    add(
        "--output",
        help="a new folder for the result as Parquet; without it the first rows are shown",
    )
    add(
        "--set",
        type=_pair,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="such as cutoff=2025-06-01",
    )
    add(
        "--strict",
        action="store_true",
        help="fail if there are rows, other than those marked as passed",
    )

    add = command(drift)
    add("drops", help="holds the files below entity=<name>/drop_no=<number>/")

    add = command(show)
    add("table", help="the table's folder")
    add("--where", default="true", help="a SQL condition")

    add = command(expired)
    add("table", help="the table's folder")
    return parser


def _warehouse_arguments(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--warehouse", required=True, help="the folder that holds all tables"
    )
    parser.add_argument(
        "--catalog", help="register the tables in this catalog, such as spark_catalog"
    )
    parser.add_argument(
        "--schema", type=_pair, action="append", default=[], metavar="LAYER=SCHEMA"
    )
    parser.add_argument(
        "--default-schema", default="default", help="for a layer whose schema is blank"
    )


def _build_warehouse(spark: SparkSession, options: Namespace) -> Warehouse:
    schemas = {layer: layer for layer in LAYERS} | dict(options.schema)
    return Warehouse(
        spark, options.warehouse, schemas, options.default_schema, options.catalog
    )


def _csv_arguments(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--source", required=True, help="holds one folder of CSV files per entity"
    )
    parser.add_argument(
        "--checkpoints", required=True, help="remembers which files were read"
    )


def _topic_arguments(parser: ArgumentParser) -> None:
    place = parser.add_mutually_exclusive_group(required=True)
    place.add_argument(
        "--kafka", metavar="SERVERS", help="the bootstrap servers of a Kafka cluster"
    )
    place.add_argument(
        "--topic-folders", metavar="FOLDER", help="holds one Parquet folder per topic"
    )
    parser.add_argument(
        "--kafka-options",
        type=Path,
        metavar="FILE",
        help="JSON with connector options and secrets",
    )


def _build_topics(options: Namespace) -> Topics:
    if options.topic_folders:
        return FolderTopics(options.topic_folders)
    return KafkaTopics(
        options.kafka,
        json.loads(options.kafka_options.read_text()) if options.kafka_options else {},
    )


def _sink_arguments(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--table", required=True, help="the folder of the table to keep"
    )
    parser.add_argument("--checkpoint", required=True)
    parser.add_argument(
        "--interval",
        help="such as '1 minute'; without it the stream stops when it has caught up",
    )
    parser.add_argument(
        "--tidy",
        action="store_true",
        help="remove what this run wrote once it has replaced it",
    )


def _build_sink(spark: SparkSession, options: Namespace) -> Sink:
    return Sink(
        Table(spark, options.table, tidy=options.tidy),
        options.checkpoint,
        options.interval,
    )


def _parse_report_settings(options: Namespace) -> dict[str, object]:
    """The `--set` values in the types of the report's parameters. A duration is given in hours."""
    readers = {
        int: int,
        date: date.fromisoformat,
        datetime | None: datetime.fromisoformat,
        timedelta: lambda hours: timedelta(hours=float(hours)),
    }
    types = {
        name: kind
        for name, kind in inspect.get_annotations(REPORTS[options.name]).items()
        if kind in readers
    }
    if unknown := dict(options.set).keys() - types.keys():
        raise SystemExit(
            f"{options.name} takes the settings {sorted(types)}, not {sorted(unknown)}"
        )
    return {name: readers[types[name]](value) for name, value in options.set}


def _pair(text: str) -> tuple[str, str]:
    name, equals, value = text.partition("=")
    if not equals:
        raise ArgumentTypeError(f"{text!r} is not of the form name=value")
    return name, value
