"""Bronze-to-silver and silver-to-gold steps of the ride job."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame

from tierflow.operators.merge import filter_above_high_water_mark
from tierflow.operators.stored import snapshot, upsert
from tierflow.plans.ride.entities import UPDATED_AT, Entity
from tierflow.sources.streamed import DROP_NO, DropTable
from tierflow.sources.tables import Table
from tierflow.sources.warehouse import LAYERS, Warehouse
from tierflow.streaming.widening import WidenedTypes


def refresh_silver(
    silver: Table,
    entity: Entity,
    bronze: DataFrame,
    through_drop: int,
    lookback: timedelta = timedelta(0),
) -> None:
    """Upsert the `bronze` drops up to and including `through_drop` into the entity's silver table.

    Previously merged drops are skipped, since their records cannot supersede the stored rows.

    Most entities are cleaned and given a processing timestamp. An incremental entity keeps its source columns and,
    after its first run, loads only records updated after the table's high-water mark minus `lookback`, even for
    new ids; `audits.find_trips_missed_by_watermark` reports the trips this misses.
    """
    if silver.has_reached(through_drop):
        return
    incoming_df = bronze.where(f"{DROP_NO} <= {through_drop}")
    if silver.progress is not None:
        incoming_df = incoming_df.where(f"{DROP_NO} > {silver.progress}")
    if entity.incremental and silver.count():
        incoming_df = filter_above_high_water_mark(
            incoming_df, UPDATED_AT, silver.high_water_mark, lookback
        )
    transform = partial(as_silver, entity)
    upsert(
        silver,
        incoming_df,
        [entity.key],
        UPDATED_AT,
        [DROP_NO],
        transform,
        through_drop,
        entity.incremental,
    )


def as_silver(entity: Entity, records: DataFrame) -> DataFrame:
    """Convert bronze records to the entity's silver schema."""
    if entity.incremental:
        return records.selectExpr(
            *dict.fromkeys([*entity.columns, *records.columns])
        ).drop(DROP_NO)
    return entity.clean(records).selectExpr(
        f"* EXCEPT ({DROP_NO})", "localtimestamp() AS process_timestamp"
    )


def refresh_gold(gold: Table, entity: Entity, silver: Table) -> None:
    """Snapshot the entity's silver table into its SCD Type 2 history table."""
    snapshot(gold, silver, [entity.key], UPDATED_AT)


def get_entity_table(
    warehouse: Warehouse, layer: str, entity: Entity
) -> Table | DropTable:
    table_cls = DropTable if layer == "bronze" else Table
    return table_cls(
        warehouse.spark, warehouse.path_of(layer, entity.table_name(layer))
    )


def register_tables(warehouse: Warehouse, entity: Entity) -> None:
    """Register views of the entity's tables with their current data and types, if the warehouse has a catalog."""
    if warehouse.catalog is None:
        return
    widened_types = WidenedTypes(get_entity_table(warehouse, "bronze", entity))
    for layer in LAYERS:
        if (table := get_entity_table(warehouse, layer, entity)).exists:
            warehouse.register_view(
                layer,
                entity.table_name(layer),
                table,
                widened_types.columns(table.schema.names),
            )
