"""SCD Type 2 history: one row per version of a record, valid from `valid_from` until `valid_to`."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tierflow.functions.sql import (
    array_of,
    case_when,
    first_matching_label,
    identifier_list,
    quoted,
)
from tierflow.functions.times import OPEN_END
from tierflow.operators.running import RunningAggregate, with_running_aggregates
from tierflow.operators.skew import HotKeyPredicate
from tierflow.sources.tables import IS_FINAL, IS_NEW

_NEXT_START = {"_next_start": RunningAggregate("min", "valid_from", following=True)}
_VALID_TO = f"coalesce(_next_start, {OPEN_END}) AS valid_to"


def compute_scd2_changes(
    snapshot_df: DataFrame,
    open_versions: DataFrame | None,
    keys: Sequence[str],
    updated_at: str,
) -> DataFrame:
    """Apply `snapshot_df` (one row per key) to `open_versions` and return the new, closed and unchanged versions.

    A new key opens a version, flagged `IS_NEW`. An `updated_at` strictly later than the open version's `valid_from`
    closes that version, flagged `IS_FINAL`, and opens another; any other difference is ignored. Keys missing from
    the snapshot stay open, and rows with a null key are dropped. `scd_id` is a hash of the key and `valid_from`.

    `open_versions` is None on the initial load.
    """
    hash_inputs = ", ".join(
        f"hex(string({quoted(name)}))" for name in [*keys, updated_at]
    )
    candidate_versions = snapshot_df.where(
        " AND ".join(f"{quoted(key)} IS NOT NULL" for key in keys)
    ).selectExpr(
        "*",
        f"md5(concat_ws('|', {hash_inputs})) AS scd_id",
        f"{quoted(updated_at)} AS valid_from",
    )
    if open_versions is None:
        return candidate_versions.selectExpr(
            "*", f"{OPEN_END} AS valid_to", f"true AS {IS_NEW}", f"false AS {IS_FINAL}"
        )

    def build_version_struct(struct_column: str, valid_to: str = OPEN_END) -> str:
        flags = f"{struct_column == '_new'} AS {IS_NEW}, {valid_to != OPEN_END} AS {IS_FINAL}"
        return f"struct({struct_column}.*, CAST({valid_to} AS timestamp_ntz) AS valid_to, {flags})"

    versions_by_condition = {
        "_old IS NULL": array_of([build_version_struct("_new")]),
        "_new.valid_from > _old.valid_from": array_of(
            [
                build_version_struct("_new"),
                build_version_struct("_old", "_new.valid_from"),
            ]
        ),
    }
    return (
        candidate_versions.selectExpr(*map(quoted, keys), "struct(*) AS _new")
        .join(
            open_versions.drop("valid_to").selectExpr(
                *map(quoted, keys), "struct(*) AS _old"
            ),
            list(keys),
            "full",
        )
        .selectExpr(
            f"inline({case_when(versions_by_condition, array_of([build_version_struct('_old')]))})"
        )
    )


def with_valid_to(
    versions: DataFrame, keys: Sequence[str], hot: HotKeyPredicate
) -> DataFrame:
    """Add `valid_to`: the key's next `valid_from`, or `OPEN_END`. Expects one `valid_from` per version."""
    windowed_df = with_running_aggregates(
        versions, keys, ["valid_from"], _NEXT_START, hot
    )
    return windowed_df.selectExpr("* EXCEPT (_next_start)", _VALID_TO)


def with_version_metadata(
    versions: DataFrame, keys: Sequence[str], hot: HotKeyPredicate
) -> DataFrame:
    """Like `with_valid_to`, but also add a 1-based `version_no` and an `is_current` flag."""
    aggregates = {"_earlier": RunningAggregate("sum", "1L"), **_NEXT_START}
    return with_running_aggregates(
        versions, keys, ["valid_from"], aggregates, hot
    ).selectExpr(
        *map(quoted, keys),
        "int(coalesce(_earlier, 0) + 1) AS version_no",
        f"* EXCEPT (valid_from, {identifier_list([*keys, *aggregates])})",
        "valid_from",
        _VALID_TO,
        "_next_start IS NULL AS is_current",
    )


def flag_history_errors(
    history: DataFrame,
    keys: Sequence[str],
    hot: HotKeyPredicate,
    tasks: int | None = None,
) -> DataFrame:
    """Add a `fault` column that is null if a version ends where the next begins, or is the last one and open.

    Otherwise it is `no_end` (null `valid_to`), `overlap`, `gap` or `never_reopened` (the key's last version is
    closed). A null `valid_from` sorts first, so a key is valid only if it has exactly one open version.
    `hot` and `tasks` control skew handling and the partition count, as in `with_running_aggregates`.
    """
    fault_expr = first_matching_label(
        {
            "no_end": "valid_to IS NULL",
            "overlap": f"_later > 0 AND (valid_to = {OPEN_END} OR _undated > 0 OR valid_to > _next_start)",
            "gap": "valid_to < _next_start",
            "never_reopened": f"_later IS NULL AND valid_to != {OPEN_END}",
        }
    )
    aggregates = {
        "_later": RunningAggregate("sum", "1L", following=True),
        "_undated": RunningAggregate(
            "sum", "bigint(valid_from IS NULL)", following=True
        ),
        **_NEXT_START,
    }
    windowed_df = with_running_aggregates(
        history, keys, ["valid_from", "valid_to"], aggregates, hot, tasks
    )
    return windowed_df.selectExpr(
        f"* EXCEPT ({identifier_list(aggregates)})", f"{fault_expr} AS fault"
    )
