"""Streaming version of the food job: incrementally processes new messages through bronze, silver and gold."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierflow.frames import small_frame, union_by_name
from tierflow.functions.sql import literal
from tierflow.plans.food.events import FEEDS, Feed
from tierflow.plans.food.models import LAYER_BY_TABLE, Model, get_downstream_models
from tierflow.session import run_in_parallel
from tierflow.sources.partitioning import id_partition_expr
from tierflow.sources.streamed import StreamedTable
from tierflow.sources.topics import Topics
from tierflow.sources.warehouse import LAYERS, Warehouse, sort_layers
from tierflow.streaming.sinks import Sink, make_partition_merge_writer


@dataclass(frozen=True)
class LiveFoodJob:
    """Incrementally maintains the same 15 tables as `FoodJob`, in a separate warehouse.

    Each table streams from its source with its own checkpoint. New rows are merged into the two dimension
    tables; all other tables are plain append-only Parquet folders.
    """

    warehouse: Warehouse
    topics: Topics
    checkpoint_root: str

    def run(self, layers: Sequence[str] = LAYERS) -> None:
        """Process new data for `layers`, resuming from the last checkpoints. Without new data, no table changes."""
        layers = sort_layers(layers)

        def process_feed(feed: Feed) -> None:
            if "bronze" in layers:
                self._append(
                    feed.bronze_table,
                    self.topics.stream(self.warehouse.spark, feed.topic).select(
                        "value"
                    ),
                )
            self._pass_on(feed.bronze_table, layers)

        run_in_parallel(self.warehouse.spark, process_feed, FEEDS)

    def summary(self) -> DataFrame:
        """Return the current `row_count` and `latest_event` per `layer` and `table_name`."""
        # Add an uncounted placeholder row per table so that empty and missing tables appear in the summary.
        placeholder_rows = [
            (layer, name, None, None) for name, layer in LAYER_BY_TABLE.items()
        ]
        dfs = [
            small_frame(
                self.warehouse.spark,
                placeholder_rows,
                "layer string, table_name string, n int, time timestamp_ntz",
            )
        ]
        for name, layer in LAYER_BY_TABLE.items():
            if (table_df := self.warehouse.read(layer, name)) is not None:
                time_exprs = [
                    f"{column} AS time"
                    for column, dtype in table_df.dtypes
                    if dtype == "timestamp_ntz"
                ]
                label_exprs = (
                    f"{literal(layer)} AS layer",
                    f"{literal(name)} AS table_name",
                )
                dfs.append(table_df.selectExpr(*label_exprs, "1 AS n", *time_exprs))
        aggregates = F.expr("count(n) AS row_count"), F.expr(
            "max(time) AS latest_event"
        )
        return union_by_name(dfs).groupBy("layer", "table_name").agg(*aggregates)

    def _pass_on(self, name: str, layers: Sequence[str]) -> None:
        source = self._table(name)

        def update_model(model: Model) -> None:
            if LAYER_BY_TABLE[model.name] in layers and model.key:
                self._merge(model, source.follow())
            elif LAYER_BY_TABLE[model.name] in layers:
                self._append(model.name, model.build(source.follow()))
            self._pass_on(model.name, layers)

        if source.exists:
            run_in_parallel(
                self.warehouse.spark, update_model, get_downstream_models(name)
            )

    def _append(self, name: str, stream: DataFrame) -> None:
        table = self._table(name)
        table.append(stream, f"{self.checkpoint_root}/{name}")
        self.warehouse.register_view(LAYER_BY_TABLE[name], name, table)

    def _merge(self, model: Model, stream: DataFrame) -> None:
        table = self.warehouse.table("gold", model.name)
        merge_writer = make_partition_merge_writer(
            table, id_partition_expr(table.spark, model.key), model.build
        )
        updates = stream.select(*model.build(stream).columns)
        Sink(table, f"{self.checkpoint_root}/{model.name}").start(
            updates, merge_writer
        ).awaitTermination()
        self.warehouse.register_view("gold", model.name, table)

    def _table(self, name: str) -> StreamedTable:
        return StreamedTable(
            self.warehouse.spark, self.warehouse.path_of(LAYER_BY_TABLE[name], name)
        )
