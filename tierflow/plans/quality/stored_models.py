"""Declarative unique and not-null tests for stored warehouse tables."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierflow.frames import small_frame, union_by_name
from tierflow.functions.sql import (
    array_of,
    schema_ddl,
    literal,
    identifier_list,
    quoted,
    struct_of,
)
from tierflow.plans.ride.entities import ENTITIES
from tierflow.sources.warehouse import Warehouse

# Failure count per test kind. `rows` is the row count of each distinct value; `complete` means it has no nulls.
_FAILURE_COUNT_EXPRS = {
    "unique": "count_if(complete AND rows > 1)",
    "not_null": "coalesce(sum(if(complete, 0, rows)), 0)",
}


@dataclass(frozen=True)
class ModelTest:
    """The test `kinds` to run on a combination of columns. `label`, if set, replaces the table name in results."""

    layer: str
    table: str
    columns: Sequence[str]
    kinds: Sequence[str] = tuple(_FAILURE_COUNT_EXPRS)
    label: str | None = None

    def __post_init__(self) -> None:
        if (
            not self.columns
            or not self.kinds
            or not set(self.kinds) <= set(_FAILURE_COUNT_EXPRS)
        ):
            raise ValueError(
                f"a test needs columns and some of the kinds {list(_FAILURE_COUNT_EXPRS)}"
            )


RIDE_TESTS = (
    *(ModelTest("silver", entity.name, [entity.key]) for entity in ENTITIES),
    ModelTest("silver", "drivers", ["vehicle_id"]),
    ModelTest("silver", "payments", ["trip_id"]),
    *(
        ModelTest(
            "gold", entity.history_table, [entity.key, "valid_from"], label=entity.name
        )
        for entity in ENTITIES
    ),
)
FOOD_TESTS = (
    ModelTest("silver", "orders", ["order_id"]),
    ModelTest("silver", "order_items", ["order_id", "item_id"]),
    ModelTest("gold", "dim_customers", ["customer_id"]),
    ModelTest("gold", "dim_restaurant", ["restaurant_id"]),
    ModelTest("gold", "fact_orders", ["order_id"]),
    ModelTest("gold", "fact_order_items", ["order_id", "item_id"]),
)


def run_tests(warehouse: Warehouse, tests: Sequence[ModelTest]) -> DataFrame:
    """Run the tests and return one row per test and kind, with `row_count`, `failures` and `passed`.

    `not_null` counts rows with a null in any tested column; `unique` counts duplicated values, ignoring those with
    nulls. A missing table is treated as empty. Nothing is written, and a failing test does not stop the others.
    """
    return union_by_name(_run_model_test(warehouse, test) for test in tests).selectExpr(
        "*", "failures = 0 AS passed"
    )


def _run_model_test(warehouse: Warehouse, test: ModelTest) -> DataFrame:
    table_df = warehouse.read(test.layer, test.table)
    if table_df is None:
        table_df = small_frame(
            warehouse.spark, [], schema_ddl(dict.fromkeys(test.columns, "string"))
        )
    not_null_expr = " AND ".join(
        f"value.{quoted(name)} IS NOT NULL" for name in test.columns
    )
    result_exprs = [
        struct_of(
            test_name=literal(kind),
            row_count="coalesce(sum(rows), 0)",
            failures=_FAILURE_COUNT_EXPRS[kind],
        )
        for kind in test.kinds
    ]
    return (
        table_df.groupBy(F.expr(f"struct({identifier_list(test.columns)}) AS value"))
        .agg(F.expr("count(*) AS rows"))
        .selectExpr("rows", f"{not_null_expr} AS complete")
        .selectExpr(f"{array_of(result_exprs)} AS results")
        .selectExpr(
            f"{literal(test.layer)} AS layer",
            f"{literal(test.label or test.table)} AS table_name",
            f"{literal(','.join(test.columns))} AS column_names",
            "inline(results)",
        )
    )
