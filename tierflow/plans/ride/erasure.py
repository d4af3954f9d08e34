"""On-request erasure of customer PII from the customer, trip and payment tables in all three layers."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierflow.frames import (
    broadcast_if_small,
    fits_broadcast,
    estimate_row_bytes,
    union_by_name,
)
from tierflow.functions.sql import literal
from tierflow.plans.ride.entities import CUSTOMERS, PAYMENTS, TRIPS, UPDATED_AT, Entity
from tierflow.plans.ride.layers import get_entity_table, refresh_gold, refresh_silver
from tierflow.session import run_in_parallel
from tierflow.sources.partitioning import id_partition_expr
from tierflow.sources.scratch import StagingTable, scratch_scope
from tierflow.sources.streamed import DROP_NO
from tierflow.sources.tables import FINAL_PARTITION, IS_FINAL, IS_NEW, Partitions
from tierflow.sources.warehouse import LAYERS, Warehouse

log = logging.getLogger(__name__)

ERASABLE_ENTITIES = (CUSTOMERS, TRIPS, PAYMENTS)

_KEY = CUSTOMERS.key
_TABLES = list(product(LAYERS, ERASABLE_ENTITIES))

# PII column names across all layers. Customer rows keep the customer id; in trips and payments only that is nulled.
_PII_COLUMNS = {
    CUSTOMERS.name: "first_name last_name full_name email phone_number cleaned_phone_number city signup_date".split(),
    TRIPS.name: [_KEY],
    PAYMENTS.name: [_KEY],
}


@dataclass(frozen=True)
class CustomerErasureJob:
    """Maintains the nine entity tables, silver `erased_customers` (the requested ids) and gold `erasure_report`.

    Spark's file sink is append-only, so this job stores bronze as rewritable tables partitioned by drop.
    It therefore needs a separate warehouse from the ride job.
    """

    warehouse: Warehouse

    def __post_init__(self) -> None:
        if any(
            get_entity_table(self.warehouse, "bronze", entity).exists
            for entity in ERASABLE_ENTITIES
        ):
            raise ValueError(
                f"the bronze tables of {self.warehouse.root} can only be appended to"
            )

    def apply(
        self, bronze_dfs: Mapping[str, DataFrame], requests_df: DataFrame, drop_no: int
    ) -> list[str]:
        """Load one drop's `bronze_dfs`, keyed by entity, then erase PII for all current and previous requests.

        Requests with a null or unknown id erase nothing. Erasure never adds or removes rows or versions.
        The report is written before erasing, so an interrupted or repeated run counts each row exactly once.

        Superseded files are deleted if this warehouse instance wrote them. Returns the superseded directories from
        other runs of the program: they may still contain PII, and erasure is complete only once they are deleted.
        """
        spark = self.warehouse.spark
        requests_table = self.warehouse.table("silver", "erased_customers")
        run_in_parallel(
            spark,
            lambda entity: self._load(entity, bronze_dfs[entity.name], drop_no),
            ERASABLE_ENTITIES,
        )
        if not requests_table.has_reached(drop_no):
            requests_table.append(requests_df.select(_KEY).dropna().distinct(), drop_no)

        with scratch_scope():
            ids_df = requests_table.read().distinct().toDF("requested_id")
            ids_df, metrics = StagingTable("erased").save(
                ids_df, bytes=f"sum({estimate_row_bytes(ids_df.columns)})"
            )
            ids_df, in_place = broadcast_if_small(
                ids_df, metrics["bytes"]
            ), fits_broadcast(metrics["bytes"])
            report_table = self.warehouse.table("gold", "erasure_report")
            if not report_table.has_reached(drop_no):
                report_table.append(self._counts(ids_df, drop_no), drop_no)
            expired_per_table = run_in_parallel(
                spark, lambda table: self._erase(*table, ids_df, in_place), _TABLES
            )
        if expired_dirs := [
            path for table_dirs in expired_per_table for path in table_dirs
        ]:
            log.warning(
                "%d replaced folders of earlier runs may hold erased values and must be removed",
                len(expired_dirs),
            )
        return expired_dirs

    def report(self) -> DataFrame:
        """Return `rows_erased` per run (`drop_no`), `customer_id`, `layer` and `entity`."""
        return self.warehouse.table("gold", "erasure_report").read()

    def _load(self, entity: Entity, df: DataFrame, drop_no: int) -> None:
        bronze, silver, gold = (
            self.warehouse.table(layer, entity.table_name(layer)) for layer in LAYERS
        )
        if not bronze.has_reached(drop_no):
            incoming_df = df.withColumn(DROP_NO, F.lit(drop_no))
            Partitions(bronze, frozenset(), DROP_NO).replace(
                None, drop_no, in_place=incoming_df
            )
        refresh_silver(silver, entity, bronze.read(), drop_no)
        refresh_gold(gold, entity, silver)

    def _counts(self, ids_df: DataFrame, drop_no: int) -> DataFrame:
        unredacted_df = union_by_name(
            _find_unredacted_rows(
                self.warehouse.table(layer, entity.table_name(layer)).read(),
                entity,
                ids_df,
            ).selectExpr(
                f"{drop_no} AS {DROP_NO}",
                _KEY,
                f"{literal(layer)} AS layer",
                f"{literal(entity.name)} AS entity",
            )
            for layer, entity in _TABLES
        )
        return unredacted_df.groupBy(*unredacted_df.columns).agg(
            F.expr("count(*) AS rows_erased")
        )

    def _erase(
        self, layer: str, entity: Entity, ids_df: DataFrame, in_place: bool
    ) -> list[str]:
        """Rewrite the partitions that contain PII to erase, and return the remaining superseded directories.

        Rows stay `in_place` if `ids_df` is broadcast. Otherwise the join shuffles them, so they are repartitioned.
        """
        table = self.warehouse.table(layer, entity.table_name(layer))
        partition_by = (
            DROP_NO if layer == "bronze" else id_partition_expr(table.spark, entity.key)
        )
        if affected_partitions := table.partitions_for(
            _find_unredacted_rows(table.read(), entity, ids_df), partition_by
        ).names:
            final_has_pii = (
                table.folders([FINAL_PARTITION])
                and not _find_unredacted_rows(
                    table.read([FINAL_PARTITION]), entity, ids_df
                ).isEmpty()
            )
            final_partitions = {FINAL_PARTITION} if final_has_pii else set()
            existing_df = union_by_name(
                table.read(names).selectExpr(
                    "*",
                    f"false AS {IS_NEW}",
                    f"{names is final_partitions} AS {IS_FINAL}",
                )
                for names in (affected_partitions, final_partitions)
            )
            target_partitions = Partitions(
                table, affected_partitions | final_partitions, partition_by
            )
            redacted_df = _redact_pii(existing_df, entity, ids_df)
            if in_place:
                target_partitions.replace(
                    None, table.progress, UPDATED_AT, in_place=redacted_df
                )
            else:
                target_partitions.replace(redacted_df, table.progress, UPDATED_AT)
        self.warehouse.register_view(layer, entity.table_name(layer), table)
        table.free_storage()
        return table.expired_folders()


def _get_pii_columns(df: DataFrame, entity: Entity) -> list[str]:
    return [name for name in _PII_COLUMNS[entity.name] if name in df.columns]


def _find_unredacted_rows(
    df: DataFrame, entity: Entity, ids_df: DataFrame
) -> DataFrame:
    """Return the rows that still contain PII for the customers in `ids_df`."""
    pii_df = df.dropna("all", subset=_get_pii_columns(df, entity))
    return pii_df.join(ids_df, F.expr(f"{_KEY} = requested_id"), "left_semi")


def _redact_pii(df: DataFrame, entity: Entity, ids_df: DataFrame) -> DataFrame:
    redacted_columns = {
        name: F.expr(f"if(requested_id IS NULL, {name}, NULL)")
        for name in _get_pii_columns(df, entity)
    }
    return (
        df.join(ids_df, F.expr(f"{_KEY} = requested_id"), "left")
        .withColumns(redacted_columns)
        .drop("requested_id")
    )
