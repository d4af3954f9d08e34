"""Read directories of CSV files that have a header row. Column types are given as `{name: SQL type}`."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from enum import StrEnum

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierflow.functions.csv_fields import fitting_types, narrowest_type, typed_value
from tierflow.functions.sql import schema_ddl, identifier_list, quoted
from tierflow.sources.streamed import create_file_stream_reader

# Quotes inside a quoted field are escaped by doubling, and whitespace is never trimmed.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# By default a file stream stops tracking files after a week, and would then reprocess an overwritten file.
_FILE_TRACKING_OPTIONS = {"maxFileAge": "36500d"}
_STREAM_OPTIONS = CSV_OPTIONS | _FILE_TRACKING_OPTIONS


class CsvLayout(StrEnum):
    """CSV layouts supported for ingestion."""

    # One record per line, plain decimals and second precision. Large files are split across tasks, and a
    # malformed line cannot affect the next.
    LINES = "lines"
    # A database export: allows multiline quoted fields, scientific notation and microsecond precision.
    EXPORT = "export"


def build_string_schema(columns: Iterable[str]) -> str:
    """Build a DDL schema that reads every column as a raw string."""
    return schema_ddl(dict.fromkeys(columns, "string"))


def infer_types(spark: SparkSession, source_dir: str) -> dict[str, str]:
    """Infer, for each CSV column in `source_dir`, the narrowest type that fits all its values."""
    raw_df = spark.read.options(**CSV_OPTIONS).csv(source_dir)
    if not raw_df.columns:
        raise ValueError(f"the files in {source_dir} have no header")
    compatible_types = infer_compatible_types(raw_df)
    return {name: narrowest_type(compatible_types.get(name)) for name in raw_df.columns}


def infer_compatible_types(
    df: DataFrame, types_of: Callable[[str], str] = fitting_types
) -> dict[str, int]:
    """Map each string column to a bitmask of the types compatible with all its values, omitting all-null columns."""
    types_by_position = infer_types_by_position(df, df.columns, types_of=types_of)
    return {
        df.columns[position]: type_mask
        for position, type_mask in types_by_position.collect()
    }


def infer_types_by_position(
    df: DataFrame,
    columns: Sequence[str],
    group_by: Sequence[str] = (),
    types_of: Callable[[str], str] = fitting_types,
) -> DataFrame:
    """Return the bitmask of `types` compatible with all values, per `group_by` group and `position` in `columns`."""
    return (
        df.selectExpr(
            *group_by,
            f"posexplode(array({identifier_list(columns)})) AS (position, field)",
        )
        .where("field IS NOT NULL")
        .groupBy(*group_by, "position")
        .agg(F.expr(f"bit_and({types_of('field')}) AS types"))
    )


def build_cast_exprs(
    column_types: Mapping[str, str], cast_fn: Callable[[str, str], str] = typed_value
) -> list[str]:
    """Build expressions that cast string columns to `column_types`. Invalid values become null."""
    return [
        f"{cast_fn(quoted(name), data_type)} AS {quoted(name)}"
        for name, data_type in column_types.items()
    ]


def stream_fields(
    spark: SparkSession,
    source_dir: str,
    columns: Iterable[str],
    corrupt_record_column: str | None = None,
) -> DataFrame:
    """Stream the CSV lines in `source_dir` as string columns. Missing fields are null and extra fields are ignored.

    If `corrupt_record_column` is given, that column holds each line that has too few or too many fields.
    """
    reader = create_file_stream_reader(spark).options(**_STREAM_OPTIONS)
    if corrupt_record_column:
        reader = reader.option("columnNameOfCorruptRecord", corrupt_record_column)
        columns = [*columns, corrupt_record_column]
    return reader.schema(build_string_schema(columns)).csv(source_dir)


def stream_csv(
    spark: SparkSession,
    source_dir: str,
    column_types: Mapping[str, str],
    layout: CsvLayout,
) -> DataFrame:
    """Stream CSV records as typed columns. Each file name is read once, and malformed lines do not fail the stream."""
    if layout == CsvLayout.EXPORT:
        return (
            create_file_stream_reader(spark)
            .options(**_STREAM_OPTIONS, multiLine="true")
            .schema(schema_ddl(column_types))
            .csv(source_dir)
        )
    return stream_fields(spark, source_dir, column_types).selectExpr(
        *build_cast_exprs(column_types)
    )


def stream_file_paths(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the `path` of each new file in `source_dir`, without opening it."""
    schema = "path string, modificationTime timestamp, length long, content binary"
    return (
        spark.readStream.options(**_FILE_TRACKING_OPTIONS)
        .schema(schema)
        .load(source_dir, "binaryFile")
        .select("path")
    )
