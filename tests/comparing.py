"""Helpers for comparing Spark results with expected rows or with a DuckDB query over the same archive."""

import math
import re
from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query with each Parquet table in `data_dir` registered as a view."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return conn.sql(sql).to_arrow_table()


def get_physical_plan(rows: DataFrame) -> str:
    """Return the formatted physical plan."""
    return rows.sparkSession._jvm.PythonSQLUtils.explainString(
        rows._jdf.queryExecution(), "formatted"
    )


def steps_of(rows: DataFrame) -> Counter[str]:
    """Count physical plan operators by type, such as `Scan` or `Exchange`."""
    return Counter(re.findall(r"^\(\d+\) (\w+)", get_physical_plan(rows), re.MULTILINE))


def assert_rows(actual: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that the DataFrame has exactly the expected rows, in any order. Pass expected arrays as tuples."""
    rows = zip(*(column.to_pylist() for column in actual.toArrow().columns))
    actual_rows = (
        tuple(tuple(value) if isinstance(value, list) else value for value in row)
        for row in rows
    )
    assert Counter(actual_rows) == Counter(expected)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order and floating-point rounding errors."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert [_normalize_type(field.type) for field in actual.schema] == [
        _normalize_type(f.type) for f in expected.schema
    ]
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert row == expected_row or all(
            map(_is_close, row.values(), expected_row.values())
        ), f"{row} instead of {expected_row}"


def _normalize_type(data_type: pa.DataType) -> object:
    if pa.types.is_list(data_type):
        return [_normalize_type(data_type.value_type)]
    if pa.types.is_struct(data_type):
        return {field.name: _normalize_type(field.type) for field in data_type}
    return str(data_type)


def _sorted_rows(table: pa.Table) -> list[dict]:
    non_float_cols = [
        field.name for field in table.schema if not pa.types.is_floating(field.type)
    ]
    float_cols = [name for name in table.column_names if name not in non_float_cols]
    return sorted(
        table.to_pylist(),
        key=lambda row: (
            repr([row[name] for name in non_float_cols]),
            [-math.inf if row[name] is None else row[name] for name in float_cols],
        ),
    )


def _is_close(value: object, wanted: object) -> bool:
    if isinstance(value, float) and isinstance(wanted, float):
        return math.isclose(value, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return value == wanted
