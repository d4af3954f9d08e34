"""Roll back a bad data drop after later drops have been loaded."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame

from tierflow.frames import small_frame, union_by_name
from tierflow.functions.sql import literal, identifier_list
from tierflow.functions.times import OPEN_END, interval
from tierflow.operators.dedup import latest_per_key
from tierflow.operators.history import compute_scd2_changes, with_valid_to
from tierflow.operators.screening import KeyScreen, should_prefilter
from tierflow.plans.ride.audits import compute_high_water_marks
from tierflow.plans.ride.entities import ENTITIES, UPDATED_AT, Entity
from tierflow.plans.ride.layers import as_silver, get_entity_table, register_tables
from tierflow.session import run_in_parallel
from tierflow.sources.scratch import (
    materialize_lookup,
    create_scratch_folder,
    scratch_scope,
)
from tierflow.sources.streamed import DROP_NO
from tierflow.sources.tables import IS_FINAL, IS_NEW, Partitions, Table
from tierflow.sources.warehouse import LAYERS, Warehouse

_REPORT_SCHEMA = """entity string, record_id bigint, valid_from timestamp_ntz, change_type string,
    old_valid_to timestamp_ntz, new_valid_to timestamp_ntz"""

# Progress markers for an entity's report table. The diff is persisted before the tables are replaced.
_REPORTED, _REPAIRED = 1, 2


def roll_back_drop(
    warehouse: Warehouse,
    drop_no: int,
    entities: Sequence[Entity] = ENTITIES,
    lookback: timedelta = timedelta(0),
) -> DataFrame:
    """Restore all layers as if the drop had never been loaded, and return the gold versions that differ.

    Silver and gold are rebuilt from the remaining bronze data in one pass, as if the job had run after each drop.
    The report marks versions as `removed`, `added` or `changed` and is stored in the gold layer. An interrupted
    rollback is safe to retry. An unknown drop is a no-op, and one already rolled back just returns its report.
    """
    reports = run_in_parallel(
        warehouse.spark,
        lambda entity: _roll_back_entity(warehouse, entity, drop_no, lookback),
        entities,
    )
    existing_reports = [report for report in reports if report is not None]
    return (
        union_by_name(existing_reports)
        if existing_reports
        else small_frame(warehouse.spark, [], _REPORT_SCHEMA)
    )


def _roll_back_entity(
    warehouse: Warehouse, entity: Entity, drop_no: int, lookback: timedelta
) -> DataFrame | None:
    bronze, silver, gold = (
        get_entity_table(warehouse, layer, entity) for layer in LAYERS
    )
    report = warehouse.table("gold", f"{entity.history_table}_without_drop_{drop_no}")
    if bronze.exists:
        bronze.withdraw(drop_no)
    if (
        drop_no in bronze.withdrawn
        and silver.exists
        and not report.has_reached(_REPAIRED)
    ):
        records = bronze.read().where(f"{DROP_NO} <= {silver.progress}")
        silver_partitions = silver.changed_since(0)
        with scratch_scope():
            accepted_table = Table(
                warehouse.spark, create_scratch_folder(warehouse.spark, "accepted").path
            )
            accepted_table.replace(
                _get_accepted_records(entity, records, lookback, silver_partitions)
            )
            versions = _build_versions(
                entity, accepted_table.read().where("_opens").drop("_opens", "_is_last")
            )
            if not report.exists:
                old_versions = gold.read() if gold.exists else versions.limit(0)
                report.append(_diff_versions(entity, old_versions, versions), _REPORTED)
            current_df = as_silver(
                entity,
                accepted_table.read()
                .where("_is_last")
                .drop("_opens", "_is_last", "_until"),
            )
            silver_partitions.replace(
                None, silver.progress, UPDATED_AT, in_place=current_df
            )
            gold_partitions = (
                gold.changed_since(0) if gold.exists else silver_partitions.of(gold)
            )
            history_df = versions.selectExpr(
                "*", f"valid_to != {OPEN_END} AS {IS_FINAL}"
            )
            gold_partitions.replace(None, silver.version, in_place=history_df)
        register_tables(warehouse, entity)
        report.append(report.read().limit(0), _REPAIRED)
    return report.read() if report.exists else None


def _get_accepted_records(
    entity: Entity, records: DataFrame, lookback: timedelta, partitions: Partitions
) -> DataFrame:
    """Return the record each drop's upsert stores per id, with version metadata, grouped to match `partitions`.

    `_opens` marks records that start an SCD2 version in the next snapshot, `_until` is that version's end, and
    `_is_last` marks the final silver record. An id's only record gets both flags without needing a shuffle.
    """
    if entity.incremental:
        records_with_marks = records.join(
            materialize_lookup(compute_high_water_marks(records), "marks"), DROP_NO
        )
        records = records_with_marks.where(
            f"mark IS NULL OR {UPDATED_AT} > mark - {interval(lookback)}"
        ).select(*records.columns)
    ungrouped_df = passthrough_df = None
    if should_prefilter(records):
        records, unique_key_df = KeyScreen.of_repeated([entity.key], records).split(
            records
        )
        ungrouped_df, grouped_df = partitions.split_grouped(unique_key_df)
        passthrough_df = grouped_df.selectExpr(
            "*", "true AS _opens", "true AS _is_last", f"{OPEN_END} AS _until"
        )
    candidates_df = union_by_name(
        [latest_per_key(records, [entity.key, DROP_NO], [UPDATED_AT]), ungrouped_df]
    )
    return union_by_name(
        [
            _replay_upserts(entity, candidates_df, partitions.partition_by),
            passthrough_df,
        ]
    )


def _replay_upserts(
    entity: Entity, candidates_df: DataFrame, partition_by: str
) -> DataFrame:
    """Select the rows for `_get_accepted_records` in one shuffle, given the latest record per id and drop."""
    keys = ["_range", entity.key]
    window_spec = f"PARTITION BY {identifier_list(keys)} ORDER BY {DROP_NO}"
    over_preceding = (
        f"OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    is_first_record = f"count(*) {over_preceding} = 0"
    first_timestamp_is_null = f"first({UPDATED_AT}) {over_preceding} IS NULL"
    prior_max_timestamp = f"max({UPDATED_AT}) {over_preceding}"
    is_current = f"{UPDATED_AT} >= {prior_max_timestamp}"
    update_condition = (
        f"{prior_max_timestamp} IS NULL OR {is_current}"
        if entity.incremental
        else f"NOT {first_timestamp_is_null} AND {is_current}"
    )
    accepted_df = (
        candidates_df.selectExpr("*", f"{partition_by} AS _range")
        .repartitionByRange(*keys)
        .selectExpr(
            "*",
            f"{is_first_record} OR {update_condition} AS _stored",
            f"{is_first_record} OR NOT {first_timestamp_is_null} AND {UPDATED_AT} > {prior_max_timestamp} AS _opens",
        )
        .where("_stored")
        .selectExpr(
            "*",
            f"lead({DROP_NO}) OVER ({window_spec}) IS NULL AS _is_last",
            f"{UPDATED_AT} AS valid_from",
        )
    )
    # A drop opens at most one version per id, so there are no hot keys.
    versioned_df = with_valid_to(accepted_df, [*keys, "_opens"], hot=None)
    return versioned_df.drop("_range", "_stored", "valid_from").withColumnRenamed(
        "valid_to", "_until"
    )


def _build_versions(entity: Entity, version_records: DataFrame) -> DataFrame:
    versions = compute_scd2_changes(
        as_silver(entity, version_records), None, [entity.key], UPDATED_AT
    )
    return versions.selectExpr(
        f"* EXCEPT (_until, valid_to, {IS_NEW}, {IS_FINAL})", "_until AS valid_to"
    )


def _diff_versions(entity: Entity, old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    excluded_columns = (entity.key, "valid_from", "process_timestamp", "scd_id")
    values_expr = f"struct({identifier_list(name for name in new_df.columns if name not in excluded_columns)})"
    join_key_expr = f"struct({entity.key} AS record_id, valid_from) AS version"
    return (
        old_df.selectExpr(join_key_expr, f"{values_expr} AS old")
        .join(
            new_df.selectExpr(join_key_expr, f"{values_expr} AS new"), "version", "full"
        )
        .where("old IS DISTINCT FROM new")
        .selectExpr(
            f"{literal(entity.name)} AS entity",
            "version.*",
            "CASE WHEN new IS NULL THEN 'removed' WHEN old IS NULL THEN 'added' ELSE 'changed' END AS change_type",
            "old.valid_to AS old_valid_to",
            "new.valid_to AS new_valid_to",
        )
    )
