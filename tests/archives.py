"""Builders for empty and dirty test archives, and helpers for handwritten test input."""

import json
import random
import re
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tierflow.plans.food.events import FEEDS
from tierflow.plans.ride.entities import ENTITIES

RIDE_TABLES = [entity.archived_as for entity in ENTITIES]
MESSAGE_TABLES = [feed.archived_as for feed in FEEDS]
TABLES = [
    *RIDE_TABLES,
    *MESSAGE_TABLES,
    "ride_csv_lines",
    "ride_erasure_requests",
    "cart_lines",
]


def at(minutes: float | None) -> datetime | None:
    """Return the timestamp `minutes` after midnight on a DST transition date in the test time zone."""
    return (
        None if minutes is None else datetime(2025, 3, 9) + timedelta(minutes=minutes)
    )


def make_event_json(minute: float | None = None, **fields: object) -> str:
    """Serialize an event as JSON, with `at(minute)` as its timestamp if `minute` is given."""
    return json.dumps(
        fields if minute is None else {**fields, "timestamp": at(minute).isoformat()}
    )


def make_message_rows(values: list[str | None], first_id: int = 0) -> list[tuple]:
    """Build (id, timestamp, value) rows for a message topic."""
    return [
        (message_id, at(message_id), value)
        for message_id, value in enumerate(values, first_id)
    ]


def create_empty_archive(source_dir: str, target_dir: Path) -> str:
    """Write an archive of empty tables with the source schemas."""
    for name in TABLES:
        pq.write_table(
            pq.read_schema(f"{source_dir}/{name}.parquet").empty_table(),
            target_dir / f"{name}.parquet",
        )
    return str(target_dir)


def create_dirty_archive(source_dir: str, target_dir: Path) -> str:
    """Copy an archive, injecting nulls, duplicates and skew (one hot key fills about a third of each ID column)."""
    rng = random.Random(1)
    for name in TABLES:
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        rows = table.to_pylist()
        if name in RIDE_TABLES:
            rows = [_corrupt_record(row, rows[0], rng) for row in rows]
            rows += rng.sample(rows, len(rows) // 10)
        elif name in MESSAGE_TABLES:
            rows = [_corrupt_message(row, rng) for row in rows]
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), target_dir / f"{name}.parquet"
        )
    return str(target_dir)


def _corrupt_record(row: dict, hot_key_row: dict, rng: random.Random) -> dict:
    corrupted = dict(row)
    for position, name in enumerate(row):
        if name.endswith(("_id", "_location", "email")) and rng.random() < 1 / 3:
            corrupted[name] = hot_key_row[name]
        elif position > 0 and name != "drop_no" and rng.random() < 0.05:
            corrupted[name] = None
    return corrupted


def _corrupt_message(row: dict, rng: random.Random) -> dict:
    def maybe_inject_hot_key(match: re.Match) -> str:
        return f'"{match[1]}0"' if rng.random() < 1 / 3 else match[0]

    if row["value"] is None or rng.random() < 0.03:
        return {**row, "value": None}
    return {
        **row,
        "value": re.sub(r'"(ORD|CUST|REST|DP)\d+"', maybe_inject_hot_key, row["value"]),
    }
