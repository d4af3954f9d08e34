"""Declarative data quality tests on named tables. Each function runs all of its tests in a single Spark query."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierflow.frames import union_by_name
from tierflow.functions.sql import array_of, is_in, literal, quoted, struct_of
from tierflow.sources.scratch import StagingTable

log = logging.getLogger(__name__)

Tables = Mapping[str, DataFrame]


@dataclass(frozen=True)
class ColumnTest:
    """Base class for data quality tests on a single table column."""

    table: str
    column: str

    @property
    def name(self) -> str:
        return f"{self.table}.{self.column}"


@dataclass(frozen=True)
class Unique(ColumnTest):
    """Check that all non-null values are unique."""


@dataclass(frozen=True)
class ForeignKeyCheck(ColumnTest):
    """Check that every non-null value exists in the `parent` table's column of the same name."""

    parent: str


def find_duplicate_values(
    tables: Tables, tests: Sequence[Unique]
) -> tuple[DataFrame, dict[str, bool]]:
    """Return the duplicate values (`test_name`, `key_value`, `row_count`) and whether each test passed."""
    failures = union_by_name(
        tables[test.table]
        .groupBy(F.expr(f"{quoted(test.column)} AS value"))
        .count()
        .where("value IS NOT NULL AND count > 1")
        .selectExpr(
            f"{literal(test.name)} AS test_name",
            "string(value) AS key_value",
            "count AS row_count",
        )
        for test in tests
    )
    metric_exprs = {
        f"test_{index}": f"count_if(test_name = {literal(test.name)})"
        for index, test in enumerate(tests)
    }
    failures, metrics = StagingTable("repeated-values").save(failures, **metric_exprs)
    duplicate_counts = {
        test.name: metrics[metric_name]
        for test, metric_name in zip(tests, metric_exprs)
    }
    for name, num_duplicates in duplicate_counts.items():
        if num_duplicates:
            log.warning("FAIL unique %s: %d values are repeated", name, num_duplicates)
        else:
            log.info("PASS unique %s", name)
    return failures, {
        name: num_duplicates == 0 for name, num_duplicates in duplicate_counts.items()
    }


def count_nulls(tables: Tables) -> DataFrame:
    """Check every column for nulls, returning `table_name`, `column_name`, `row_count`, `null_count` and `passed`."""

    def count_table_nulls(table_name: str, df: DataFrame) -> DataFrame:
        column_stats = [
            struct_of(
                column_name=literal(name),
                row_count="count(*)",
                null_count=f"count_if({quoted(name)} IS NULL)",
            )
            for name in df.columns
        ]
        totals = df.selectExpr(f"{array_of(column_stats)} AS columns")
        return totals.selectExpr(
            f"{literal(table_name)} AS table_name", "inline(columns)"
        )

    counts = union_by_name(
        count_table_nulls(table_name, df) for table_name, df in tables.items()
    )
    return counts.selectExpr("*", "null_count = 0 AS passed")


def find_unaccepted_values(
    df: DataFrame,
    accepted_values: Mapping[str, Sequence[str]],
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return the `keep` columns, `field_name` and `bad_value` for each non-null value not accepted for its column."""
    checks = [
        struct_of(
            field_name=literal(name),
            bad_value=f"if({is_in(quoted(name), values)}, NULL, {quoted(name)})",
        )
        for name, values in accepted_values.items()
    ]
    return df.selectExpr(*keep, f"inline({array_of(checks)})").where(
        "bad_value IS NOT NULL"
    )


def count_orphans(tables: Tables, tests: Sequence[ForeignKeyCheck]) -> DataFrame:
    """Return `test_name`, `checked_rows`, `null_rows`, `orphan_rows` and `orphan_keys` for each test.

    Both tables are partially aggregated by value before the shuffle, so frequent values do not cause skew.
    """

    def check_foreign_key(test: ForeignKeyCheck) -> DataFrame:
        value_expr = f"{quoted(test.column)} AS value"
        return (
            tables[test.table]
            .selectExpr(value_expr, "1 AS uses")
            .union(tables[test.parent].selectExpr(value_expr, "0 AS uses"))
            .groupBy("value")
            .agg(F.expr("sum(uses) AS uses"), F.expr("min(uses) = 1 AS orphaned"))
            .selectExpr(
                f"{literal(test.name)} AS test_name",
                "coalesce(sum(uses) FILTER (WHERE value IS NOT NULL), 0) AS checked_rows",
                "coalesce(sum(uses) FILTER (WHERE value IS NULL), 0) AS null_rows",
                "coalesce(sum(uses) FILTER (WHERE value IS NOT NULL AND orphaned), 0) AS orphan_rows",
                "count(value) FILTER (WHERE orphaned) AS orphan_keys",
            )
        )

    return union_by_name(map(check_foreign_key, tests))
