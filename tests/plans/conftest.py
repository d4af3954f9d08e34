"""Fixtures for building job and report inputs and for tracking rows read and shuffled."""

import pytest

from tests.archives import make_message_rows
from tierflow.operators.screening import PREFILTER_THRESHOLD_SETTING
from tierflow.plans.ride.entities import UPDATED_AT
from tierflow.sources.tables import Table
from tierflow.sources.topics import MESSAGE_SCHEMA


@pytest.fixture
def bronze(frame):
    """Build an entity's bronze table from a subset of columns. Defaults: IDs from 0, `drop_no` 1, all else null."""

    def make_table(entity, column_names, rows):
        column_names = [
            UPDATED_AT if name == "changed" else name for name in column_names.split()
        ]
        records = [
            {entity.key: row_id, "drop_no": 1, **dict(zip(column_names, row))}
            for row_id, row in enumerate(rows)
        ]
        columns = [*entity.columns, "drop_no"]
        return frame(
            [tuple(map(record.get, columns)) for record in records],
            entity.bronze_schema,
        )

    return make_table


@pytest.fixture
def topic(frame):
    """Build a topic DataFrame from the given values, followed by a null and an intentionally malformed message."""
    return lambda values: frame(
        make_message_rows([*values, None, '{"order_id": "cut']), MESSAGE_SCHEMA
    )


@pytest.fixture
def rows_read(monkeypatch):
    """Return a list that records the row count of each full or partition-pruned table read."""
    counts, original_read = [], Table.read

    def read_spy(table, partitions=None):
        counts.append(original_read(table, partitions).count())
        return original_read(table, partitions)

    monkeypatch.setattr(Table, "read", read_spy)
    return counts


@pytest.fixture
def rows_shuffled(monkeypatch, setting):
    """Return a list that records how many rows each table rewrite shuffles. All tables qualify for prefiltering."""
    setting(PREFILTER_THRESHOLD_SETTING, 0)
    counts, original_rewrite = [], Table.rewrite

    def rewrite_spy(table, old, rows, *args):
        counts.append(0 if rows is None else rows.count())
        original_rewrite(table, old, rows, *args)

    monkeypatch.setattr(Table, "rewrite", rewrite_spy)
    return counts
