"""Upserts and SCD Type 2 snapshots for stored tables, with configurable key and change timestamp columns.

The current and history tables are range-partitioned by the first key, and a run rewrites only the affected
partitions. Closed versions are stored separately and never reread. Each step commits its progress together with
its data, so it can be interrupted or rerun at any time.

For large tables, full rows are joined only for keys that need a comparison. The other rows of a partition are
copied from file to file, so a few updates in every partition do not shuffle the whole table.
"""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierflow.frames import union_by_name
from tierflow.functions.sql import quoted
from tierflow.operators.dedup import latest_per_key
from tierflow.operators.history import compute_scd2_changes
from tierflow.operators.merge import parse_key_columns, apply_upsert
from tierflow.operators.screening import KeyScreen, should_prefilter
from tierflow.sources.partitioning import id_partition_expr
from tierflow.sources.scratch import scratch_scope
from tierflow.sources.tables import IS_FINAL, IS_NEW, Table

log = logging.getLogger(__name__)


def upsert(
    table: Table,
    source_df: DataFrame,
    keys: Sequence[str],
    changed_at: str,
    tie_breakers: Sequence[str] = (),
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    progress: int | None = None,
    replace_undated: bool = False,
) -> None:
    """Upsert the latest record per key from `source_df` into `table`, creating it if needed and skipping stale records.

    The latest record has the greatest `changed_at`, then `tie_breakers`, then remaining columns. `transform` maps it
    to the table schema, row by row and without changing the key. See `apply_upsert` for what counts as stale.
    """
    keys = parse_key_columns(keys, source_df)
    affected_partitions = table.partitions_for(
        source_df, id_partition_expr(table.spark, keys[0])
    )
    target_df = affected_partitions.read()
    ungrouped_df = None
    in_place_df = None
    with scratch_scope():
        if should_prefilter(source_df, target_df):
            bloom_filter = KeyScreen.of_repeated(keys, source_df, target_df)
            source_df, inserts_df = bloom_filter.split(source_df)
            ungrouped_df, in_place_df = affected_partitions.split_grouped(
                apply_upsert(transform(inserts_df), None, keys, changed_at)
            )
            if target_df is not None:
                target_df, unchanged_df = bloom_filter.split(target_df)
                in_place_df = union_by_name(
                    [in_place_df, unchanged_df.selectExpr("*", f"false AS {IS_NEW}")]
                )
        latest_df = transform(
            latest_per_key(source_df, keys, [changed_at, *tie_breakers])
        )
        merged_df = apply_upsert(
            latest_df, target_df, keys, changed_at, replace_undated
        )
        affected_partitions.replace(
            union_by_name([merged_df, ungrouped_df]), progress, changed_at, in_place_df
        )
    log.info("%s holds %d rows", table.path, table.count())


def snapshot(
    history: Table, current: Table, keys: Sequence[str], changed_at: str
) -> None:
    """Open and close versions in `history` for the partitions of `current` that changed since the last snapshot."""
    if history.has_reached(current.version):
        return
    changed_partitions = current.changed_since(history.progress or 0)
    snapshot_df = changed_partitions.read()
    affected_partitions = changed_partitions.of(history)
    with scratch_scope():
        merged_df, in_place_df = _compute_snapshot_changes(
            snapshot_df,
            affected_partitions.read(),
            parse_key_columns(keys, snapshot_df),
            changed_at,
        )
        affected_partitions.replace(merged_df, current.version, in_place=in_place_df)
    log.info("%s holds %d versions", history.path, history.count())


def _compute_snapshot_changes(
    snapshot_df: DataFrame,
    open_versions: DataFrame | None,
    keys: Sequence[str],
    changed_at: str,
) -> tuple[DataFrame | None, DataFrame | None]:
    """Return the `compute_scd2_changes` result in two parts: joined rows, and rows that keep their input partitioning.

    Typically, a row later than all open versions has a new key, and any other row changes nothing. The exceptions
    can be found from keys and timestamps alone, and only they need the full-row join.
    """
    if not should_prefilter(snapshot_df, open_versions):
        return compute_scd2_changes(snapshot_df, open_versions, keys, changed_at), None
    if open_versions is None:
        return None, compute_scd2_changes(snapshot_df, None, keys, changed_at)

    key_columns = [quoted(key) for key in keys]
    timestamp_column = quoted(changed_at)
    max_valid_from = F.broadcast(open_versions.selectExpr("max(valid_from) AS _latest"))
    is_recent = f"coalesce({timestamp_column} > _latest, _latest IS NULL)"
    version_starts = open_versions.selectExpr(
        *key_columns, "valid_from AS _start", "true AS _seen"
    )
    bloom_filter = KeyScreen(
        snapshot_df.where(" AND ".join(f"{name} IS NOT NULL" for name in key_columns))
        .join(version_starts.hint("merge"), list(keys), "left")
        .crossJoin(max_valid_from)
        .where(
            f"if(_seen, {is_recent} OR {timestamp_column} > _start, NOT {is_recent})"
        )
        .select(*key_columns)
    )
    (rows_to_join, passthrough_rows), (versions_to_join, passthrough_versions) = (
        bloom_filter.split(snapshot_df),
        bloom_filter.split(open_versions),
    )
    new_versions = compute_scd2_changes(
        passthrough_rows.crossJoin(max_valid_from).where(is_recent).drop("_latest"),
        None,
        keys,
        changed_at,
    )
    unchanged_versions = passthrough_versions.selectExpr(
        "*", f"false AS {IS_NEW}", f"false AS {IS_FINAL}"
    )
    return compute_scd2_changes(
        rows_to_join, versions_to_join, keys, changed_at
    ), union_by_name([new_versions, unchanged_versions])
