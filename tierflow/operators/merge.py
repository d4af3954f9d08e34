"""Upsert logic and high-water mark filtering for incremental loads."""

from collections.abc import Iterable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame

from tierflow.functions.sql import timestamp_ntz_literal, quoted
from tierflow.functions.times import interval
from tierflow.sources.tables import IS_NEW

# Default high-water mark for a table with no timestamps yet.
MIN_TIMESTAMP = "1900-01-01 00:00:00"


def parse_key_columns(names: Iterable[str], df: DataFrame) -> list[str]:
    """Strip surrounding whitespace and trailing commas from configured key columns, and check that they exist."""
    keys = [name.lstrip().rstrip(", \t\r\n") for name in names]
    if not keys or not set(keys) <= set(df.columns):
        raise ValueError(f"keys {keys} must be one or more of the columns {df.columns}")
    return keys


def apply_upsert(
    source_df: DataFrame,
    target_df: DataFrame | None,
    keys: Sequence[str],
    version_column: str,
    replace_undated: bool = False,
) -> DataFrame:
    """Return `target_df` merged with `source_df` (one row per key), flagging inserted rows as `IS_NEW`.

    A source row is inserted if no target row has its key; keys containing a null never match. It replaces
    the target row if its `version_column` is greater or equal. A null version on either side prevents the
    update, except that `replace_undated` allows replacing a target row with a null version. `target_df` is
    None if the table does not exist yet.
    """
    if target_df is None:
        return source_df.selectExpr("*", f"true AS {IS_NEW}")
    skip_version_check = (
        f"_old.{quoted(version_column)} IS NULL" if replace_undated else "_old IS NULL"
    )
    upsert_condition = f"_new IS NOT NULL AND ({skip_version_check} OR _new.{quoted(version_column)} >= _old.{quoted(version_column)})"
    return (
        source_df.selectExpr(*map(quoted, keys), "struct(*) AS _new")
        .join(
            target_df.selectExpr(*map(quoted, keys), "struct(*) AS _old"),
            list(keys),
            "full",
        )
        .selectExpr(
            f"inline(array(if({upsert_condition}, _new, _old)))",
            f"_old IS NULL AS {IS_NEW}",
        )
    )


def filter_above_high_water_mark(
    df: DataFrame,
    version_column: str,
    high_water_mark: str | None,
    lookback: timedelta = timedelta(0),
) -> DataFrame:
    """Keep rows whose `version_column` is strictly after `high_water_mark` (a local ISO timestamp) minus `lookback`.

    The cutoff is a constant, so predicate pushdown lets the scan skip older files and row groups.
    """
    if lookback < timedelta(0):
        raise ValueError("the lookback must not be negative")
    if high_water_mark is None:
        return df.where(
            f"{quoted(version_column)} > {timestamp_ntz_literal(MIN_TIMESTAMP)}"
        )
    return df.where(
        f"{quoted(version_column)} > {timestamp_ntz_literal(high_water_mark)} - {interval(lookback)}"
    )
