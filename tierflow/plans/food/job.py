"""Batch job that loads the food topics into bronze, silver and gold. Runs overwrite the tables and are idempotent."""

import logging
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from tierflow.frames import small_frame
from tierflow.plans.food.events import FEEDS
from tierflow.plans.food.models import (
    GOLD_MODELS,
    GOLD_VIEWS,
    LAYER_BY_TABLE,
    SILVER_MODELS,
    get_downstream_models,
)
from tierflow.session import run_in_parallel
from tierflow.sources.topics import Topics
from tierflow.sources.warehouse import LAYERS, Description, Warehouse, sort_layers

log = logging.getLogger(__name__)

_DOCUMENT_SCHEMAS = {feed.bronze_table: feed.document for feed in FEEDS}
_MODELS = {model.name: model for model in (*SILVER_MODELS, *GOLD_MODELS)}
_ROW_COUNTS_SCHEMA = "layer string, table_name string, row_count bigint"


@dataclass(frozen=True)
class FoodJob:
    """Reads from `topics` and maintains 15 tables in `warehouse`. `feeds` maps each bronze table to its topic.

    With `strict`, a malformed message fails the job instead of producing nulls, and the previous silver table is kept.
    Bronze row groups are small because each is parsed by one task, and Parquet's default size would hold 1 GB of JSON.
    """

    warehouse: Warehouse
    topics: Topics
    feeds: Mapping[str, str] = field(
        default_factory=lambda: {feed.bronze_table: feed.topic for feed in FEEDS}
    )
    strict: bool = False
    row_group_bytes: int = 2 << 20

    def run(
        self, layers: Sequence[str] = LAYERS, only: Collection[str] | None = None
    ) -> dict[str, int]:
        """Rebuild `layers` and return the row count of each `schema.table` that was written.

        `only` limits the run to the named tables and their upstream dependencies.
        """
        required_tables, layers = self._with_sources(only), sort_layers(layers)

        def rebuild(name: str) -> dict[str, int | None]:
            """Rebuild a table and then its downstream tables, without waiting for the rest of its layer."""
            build_table = self._drain if name in self.feeds else self._build
            rows_written = (
                {name: build_table(name)}
                if LAYER_BY_TABLE.get(name, "bronze") in layers
                else {}
            )
            return rows_written | rebuild_all(
                model.name for model in get_downstream_models(name)
            )

        def rebuild_all(names: Iterable[str]) -> dict[str, int | None]:
            results = run_in_parallel(
                self.warehouse.spark,
                rebuild,
                [name for name in names if name in required_tables],
            )
            return {
                name: row_count
                for result in results
                for name, row_count in result.items()
            }

        rows_written = rebuild_all(self.feeds)
        row_counts = {}
        for layer in layers:
            for name in self.table_names(layer):
                if rows_written.get(name) is not None:
                    row_counts[f"{self.warehouse.schema_of(layer)}.{name}"] = (
                        rows_written[name]
                    )
                    log.info(
                        "%s.%s holds %d rows",
                        self.warehouse.schema_of(layer),
                        name,
                        rows_written[name],
                    )
        return row_counts

    def reset_bronze(self) -> None:
        """Drop any existing bronze tables."""
        for name in self.feeds:
            self.warehouse.drop_table("bronze", name)

    def free_storage(self, names: Collection[str]) -> DataFrame:
        """Vacuum the named tables, deleting only replaced or dropped data written by this warehouse instance.

        Returns `row_count`, `stored_rows` (across all remaining files) and `freed_bytes` for each of the 15 tables.
        Stored rows in excess of the row count are in files from other runs, which `expired_paths` lists.
        """
        names = self._checked(names)

        def vacuum_table(layer: str, name: str) -> tuple:
            table = self.warehouse.table(layer, name)
            freed_bytes = table.free_storage() if name in names else 0
            return layer, name, table.count(), table.stored_rows(), freed_bytes

        tables = [(layer, name) for layer in LAYERS for name in self.table_names(layer)]
        rows = run_in_parallel(
            self.warehouse.spark, lambda table: vacuum_table(*table), tables
        )
        return small_frame(
            self.warehouse.spark,
            rows,
            f"{_ROW_COUNTS_SCHEMA}, stored_rows bigint, freed_bytes bigint",
        )

    def table_names(self, layer: str) -> list[str]:
        if layer == "bronze":
            return list(self.feeds)
        return [
            model.name
            for model in {"silver": SILVER_MODELS, "gold": GOLD_MODELS}[layer]
        ]

    def read(self, layer: str, name: str) -> DataFrame:
        """Read a table. If it is missing (e.g. its topic was always empty), return an empty DataFrame with its schema."""
        table = self.warehouse.table(layer, name)
        if table.exists:
            return table.read()
        if layer == "bronze":
            return small_frame(self.warehouse.spark, [], "value string")
        model = _MODELS[name]
        return model.build(
            self.read(LAYER_BY_TABLE[model.source], model.source).limit(0)
        )

    def summary(self) -> DataFrame:
        """Return the `row_count` per `layer` and `table_name`, as recorded at the last write; 0 if never written."""
        row_counts = [
            (layer, name, self.warehouse.table(layer, name).count())
            for layer in LAYERS
            for name in self.table_names(layer)
        ]
        return small_frame(self.warehouse.spark, row_counts, _ROW_COUNTS_SCHEMA)

    def _drain(self, name: str) -> int | None:
        """Ingest a topic's raw values into bronze. An empty topic is skipped, as it most likely indicates an error."""
        messages = self.topics.read(self.warehouse.spark, self.feeds[name]).select(
            "value"
        )
        if messages.isEmpty():
            log.warning(
                "topic %s is empty, so bronze table %s stays as it is",
                self.feeds[name],
                name,
            )
            return None
        description = Description(f"The raw messages of topic {self.feeds[name]}.")
        write_options = {"parquet.block.size": str(self.row_group_bytes)}
        return self.warehouse.replace_table(
            "bronze", name, messages, description, write_options
        ).count()

    def _build(self, name: str) -> int | None:
        model = _MODELS[name]
        source = self.warehouse.table(LAYER_BY_TABLE[model.source], model.source)
        if not source.exists:
            log.warning("%s does not exist, so %s is not built", model.source, name)
            return None
        source_df = source.read()
        if self.strict and model.source in _DOCUMENT_SCHEMAS:
            source_df = _DOCUMENT_SCHEMAS[model.source].require_sound(source_df)
        row_count = self.warehouse.replace_table(
            LAYER_BY_TABLE[name], name, model.build(source_df), model.description
        ).count()
        for view in GOLD_VIEWS:
            if view.source == name and self.warehouse.catalog is not None:
                view.define(self.warehouse)
        return row_count

    def _checked(self, names: Collection[str] | None) -> set[str]:
        known_tables = {*self.feeds, *_MODELS}
        if unknown_tables := set(names or ()) - known_tables:
            raise ValueError(f"unknown tables: {sorted(unknown_tables)}")
        return known_tables if names is None else set(names)

    def _with_sources(self, names: Collection[str] | None) -> set[str]:
        required_tables = self._checked(names)
        for model in reversed(_MODELS.values()):
            if model.name in required_tables:
                required_tables.add(model.source)
        return required_tables
