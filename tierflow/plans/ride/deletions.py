"""Customer deletions: remove customers from the current-state table and close their SCD Type 2 history."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierflow.frames import union_by_name
from tierflow.functions.sql import first_matching_label
from tierflow.functions.times import OPEN_END
from tierflow.operators.dedup import latest_per_key
from tierflow.operators.merge import apply_upsert
from tierflow.plans.ride.entities import CUSTOMERS, RECENCY_COLUMNS, UPDATED_AT
from tierflow.sources.partitioning import id_partition_expr
from tierflow.sources.streamed import DROP_NO
from tierflow.sources.tables import IS_FINAL, IS_NEW
from tierflow.sources.warehouse import Warehouse

REQUEST_SCHEMA = (
    "request_id bigint, customer_id bigint, requested_at timestamp_ntz, drop_no int"
)

_KEY = CUSTOMERS.key


@dataclass(frozen=True)
class CustomerDeletionJob:
    """Maintains silver `customers`, gold `dim_customers` and silver `customer_deletions` (latest tombstone per id)."""

    warehouse: Warehouse

    def apply(
        self, customers_df: DataFrame, requests_df: DataFrame, drop_no: int
    ) -> None:
        """Apply one drop's customer records and deletion requests idempotently.

        A deletion supersedes every record at or before its timestamp, regardless of arrival order, so only a later
        record restores a customer. Records with a null timestamp count as oldest. Requests with a null id or
        timestamp are ignored. Tables are written sequentially, and an interrupted run resumes at the next table.
        """
        deletions_table = self.warehouse.table("silver", "customer_deletions")
        silver, gold = (
            self.warehouse.table(layer, CUSTOMERS.table_name(layer))
            for layer in ("silver", "gold")
        )
        new_tombstones_df = requests_df.selectExpr(
            _KEY, "requested_at AS deleted_at"
        ).dropna()
        ids_df = customers_df.select(_KEY).union(new_tombstones_df.select(_KEY))
        partition_expr = id_partition_expr(silver.spark, _KEY)
        affected_partitions = silver.partitions_for(ids_df, partition_expr)

        if not deletions_table.has_reached(drop_no):
            all_tombstones_df = union_by_name(
                [new_tombstones_df, affected_partitions.of(deletions_table).read()]
            )
            affected_partitions.of(deletions_table).replace(
                all_tombstones_df.groupBy(_KEY).agg(
                    F.expr("max(deleted_at) AS deleted_at")
                ),
                drop_no,
            )
        tombstones_df = affected_partitions.of(deletions_table).read()
        if not silver.has_reached(drop_no):
            latest_df = CUSTOMERS.clean(
                latest_per_key(customers_df, [_KEY], RECENCY_COLUMNS)
            ).drop(DROP_NO)
            merged_df = apply_upsert(
                latest_df,
                affected_partitions.read(),
                [_KEY],
                UPDATED_AT,
                replace_undated=True,
            )
            active_df = merged_df.join(tombstones_df, _KEY, "left").where(
                f"deleted_at IS NULL OR {UPDATED_AT} > deleted_at"
            )
            affected_partitions.replace(active_df.drop(IS_NEW, "deleted_at"), drop_no)
        if not gold.has_reached(drop_no):
            affected_partitions.of(gold).replace(
                _compute_scd2_changes_with_deletes(
                    affected_partitions.read(),
                    affected_partitions.of(gold).read(),
                    tombstones_df,
                ),
                drop_no,
            )

    def history(self) -> DataFrame:
        """Return all customer versions with `valid_from`, `valid_to` and `closed_by` (update or delete)."""
        return self.warehouse.table("gold", CUSTOMERS.history_table).read()


def _compute_scd2_changes_with_deletes(
    active_df: DataFrame, open_versions_df: DataFrame | None, tombstones_df: DataFrame
) -> DataFrame:
    new_versions_df = active_df.selectExpr(
        "*",
        f"{UPDATED_AT} AS valid_from",
        f"{OPEN_END} AS valid_to",
        "string(NULL) AS closed_by",
    )
    if open_versions_df is None:
        return new_versions_df
    is_newer_expr = "struct(new.valid_from) > struct(old.valid_from)"
    closed_by_expr = first_matching_label(
        {"delete": "new IS NULL", "update": f"old IS NOT NULL AND {is_newer_expr}"}
    )
    unchanged_fields = ", ".join(f"old.{name}" for name in new_versions_df.columns[:-2])
    closed_version_expr = f"struct({unchanged_fields}, coalesce(new.valid_from, deleted_at) AS valid_to, {closed_by_expr} AS closed_by)"
    versions_expr = f"if({closed_by_expr} IS NULL, array(coalesce(old, new)), array_compact(array({closed_version_expr}, new)))"
    return (
        new_versions_df.selectExpr(_KEY, "struct(*) AS new")
        .join(open_versions_df.selectExpr(_KEY, "struct(*) AS old"), _KEY, "full")
        .join(tombstones_df, _KEY, "left")
        .selectExpr(f"inline({versions_expr})")
        .selectExpr("*", f"closed_by IS NOT NULL AS {IS_FINAL}")
    )
