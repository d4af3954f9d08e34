"""Helpers for building SQL expressions with safely escaped identifiers and literals."""

from collections.abc import Iterable, Mapping
from datetime import date

from pyspark.sql.types import StructType


def quoted(name: str) -> str:
    """Quote `name` as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def identifier_list(names: Iterable[str]) -> str:
    """Return `names` as a comma-separated list of quoted identifiers."""
    return ", ".join(map(quoted, names))


def literal(text: str) -> str:
    """Quote `text` as a string literal. Escapes `${name}` to prevent Spark's variable substitution."""
    return (
        "'" + text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{") + "'"
    )


def timestamp_ntz_literal(value: date | str) -> str:
    """Format a date, a naive datetime or the ISO string of either as a `timestamp_ntz` literal."""
    return f"TIMESTAMP_NTZ {literal(str(value))}"


def is_in(expression: str, values: Iterable[str]) -> str:
    """Build a predicate that checks whether `expression` equals one of the strings in `values`."""
    return f"{expression} IN ({', '.join(map(literal, values))})"


def matches(expression: str, pattern: str) -> str:
    """Build a predicate that checks whether `expression` fully matches a regular expression."""
    return f"{expression} RLIKE " + literal(rf"\A(?:{pattern})\z")


def case_when(cases: Mapping[str, object], otherwise: object = "NULL") -> str:
    """Build a CASE expression from a mapping of conditions to results, evaluated in order."""
    branches = " ".join(
        f"WHEN {condition} THEN {result}" for condition, result in cases.items()
    )
    return f"CASE {branches} ELSE {otherwise} END"


def first_matching_label(
    conditions: Mapping[str, str], otherwise: str | None = None
) -> str:
    """Build a CASE expression that returns the first label whose condition is true, as a string."""
    cases = {condition: literal(label) for label, condition in conditions.items()}
    return case_when(cases, "NULL" if otherwise is None else literal(otherwise))


def struct_of(**fields: object) -> str:
    """Build a struct with one field for each named expression."""
    return f"struct({', '.join(f'{expression} AS {quoted(name)}' for name, expression in fields.items())})"


def array_of(elements: Iterable[object]) -> str:
    """Build an array of the given expressions."""
    return f"array({', '.join(map(str, elements))})"


def schema_ddl(column_types: Mapping[str, str]) -> str:
    """Build a DDL schema string from a mapping of column names to types."""
    return ", ".join(
        f"{quoted(name)} {data_type}" for name, data_type in column_types.items()
    )


def empty_query(schema: StructType) -> str:
    """Build a query that has the given schema and returns no rows."""
    columns = ", ".join(
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {quoted(field.name)}"
        for field in schema
    )
    return f"SELECT {columns} WHERE false"
