"""Look up tables by layer and name, and register them in the Spark catalog for SQL access."""

import uuid
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from tierflow.functions.sql import literal, quoted
from tierflow.sources.files import UniqueFolder
from tierflow.sources.scratch import create_scratch_folder
from tierflow.sources.streamed import DropTable, StreamedTable
from tierflow.sources.tables import Table

LAYERS = ("bronze", "silver", "gold")


def sort_layers(layers: Collection[str]) -> list[str]:
    """Return the given layers in build order."""
    if not set(layers) <= set(LAYERS):
        raise ValueError(f"layers must be among {LAYERS}, not {list(layers)}")
    return [layer for layer in LAYERS if layer in layers]


def read_stored(spark: SparkSession, path: str) -> DataFrame | None:
    """Read the table at `path` regardless of its table type, or return None if it does not exist."""
    for table_cls in (Table, DropTable, StreamedTable):
        if (table := table_cls(spark, path)).exists:
            return table.read()
    return None


@dataclass(frozen=True)
class Description:
    """Table and column descriptions, stored as comments in the catalog."""

    table: str = ""
    columns: Mapping[str, str] = field(default_factory=dict)

    def comment_on(self, column: str) -> str:
        return (
            f" COMMENT {literal(self.columns[column])}"
            if column in self.columns
            else ""
        )


@dataclass(frozen=True)
class Warehouse:
    """The tables under `root`, laid out as `<root>/<schema>/<table>`.

    `schemas` maps each layer to its schema; a layer without one uses `default_schema`. If `catalog` is
    set, jobs register their output as `<catalog>.<schema>.<table>`.

    The instance tracks the folders written by its tables, and `Table.free_storage` deletes only those.
    """

    spark: SparkSession
    root: str
    schemas: Mapping[str, str | None] = field(
        default_factory=lambda: {layer: layer for layer in LAYERS}
    )
    default_schema: str = "default"
    catalog: str | None = None
    _written: dict[str, dict[str, UniqueFolder]] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    @classmethod
    def in_scratch(
        cls, spark: SparkSession, label: str, with_catalog: bool = False
    ) -> "Warehouse":
        """Create an empty warehouse in scratch space. Its catalog schemas, if any, are unique and are not dropped."""
        root = create_scratch_folder(spark, label).path
        if not with_catalog:
            return cls(spark, root)
        suffix = uuid.uuid4().hex[:12]
        return cls(
            spark,
            root,
            {layer: f"{layer}_{suffix}" for layer in LAYERS},
            catalog="spark_catalog",
        )

    def schema_of(self, layer: str) -> str:
        """Return the layer's schema name with whitespace trimmed, falling back to the default schema."""
        return (self.schemas.get(layer) or "").strip() or self.default_schema

    def path_of(self, layer: str, name: str) -> str:
        return f"{self.root}/{self.schema_of(layer)}/{name}"

    def table(
        self, layer: str, name: str, write_options: Mapping[str, str] | None = None
    ) -> Table:
        path = self.path_of(layer, name)
        return Table(
            self.spark, path, write_options, own=self._written.setdefault(path, {})
        )

    def read(self, layer: str, name: str) -> DataFrame | None:
        """Read a table, or return None if it does not exist."""
        return read_stored(self.spark, self.path_of(layer, name))

    def catalog_name(self, layer: str, name: str) -> str:
        """Return the fully qualified SQL name of a table."""
        return f"{self._namespace(layer)}.{quoted(name)}"

    def replace_table(
        self,
        layer: str,
        name: str,
        df: DataFrame,
        description: Description = Description(),
        write_options: Mapping[str, str] | None = None,
    ) -> Table:
        """Overwrite a table and update its catalog location. Dependent views see the new data immediately."""
        table = self.table(layer, name, write_options)
        table.replace(df)
        if self.catalog is not None:
            self._create_schema(layer)
            self._register_table(self.catalog_name(layer, name), table, description)
        return table

    def register_view(
        self,
        layer: str,
        name: str,
        table: Table | StreamedTable,
        columns: Sequence[str] = (),
    ) -> None:
        """Register an incrementally updated table as a view, since the catalog cannot track its files."""
        if self.catalog is not None and table.exists:
            self.create_view(
                layer,
                name,
                f"SELECT {', '.join(columns) or '*'} FROM ({table.as_sql()})",
            )

    def create_view(self, layer: str, name: str, query: str) -> None:
        """Create or replace a view defined by `query`."""
        self._create_schema(layer)
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.catalog_name(layer, name)} AS {query}"
        )

    def drop_table(self, layer: str, name: str) -> None:
        """Drop a table written by `replace_table`, if it exists. Its files remain until they are freed or expired."""
        self.table(layer, name).drop()
        if self.catalog is not None and self._is_registered(
            self.catalog_name(layer, name)
        ):
            self.spark.sql(f"DROP TABLE {self.catalog_name(layer, name)}")

    def _register_table(
        self, qualified_name: str, table: Table, description: Description
    ) -> None:
        (folder,) = table.folders()
        if self._is_registered(qualified_name):
            existing_schema = self.spark.table(qualified_name).schema
            comments = {
                f.name: f.metadata["comment"]
                for f in existing_schema
                if "comment" in f.metadata
            }
            existing_description = Description(
                self.spark.catalog.getTable(qualified_name).description or "", comments
            )
            if (
                existing_schema.simpleString() == table.schema.simpleString()
                and existing_description == description
            ):
                self.spark.sql(
                    f"ALTER TABLE {qualified_name} SET LOCATION {literal(folder)}"
                )
                return
            self.spark.sql(f"DROP TABLE {qualified_name}")
        columns_ddl = ", ".join(
            f"{quoted(f.name)} {f.dataType.simpleString()}{description.comment_on(f.name)}"
            for f in table.schema
        )
        self.spark.sql(
            f"CREATE TABLE {qualified_name} ({columns_ddl}) USING parquet"
            f" COMMENT {literal(description.table)} LOCATION {literal(folder)}"
        )

    def _is_registered(self, qualified_name: str) -> bool:
        """Return whether the table is in the catalog. It must be external, so that dropping it deletes no files."""
        if not self.spark.catalog.tableExists(qualified_name):
            return False
        if self.spark.catalog.getTable(qualified_name).tableType != "EXTERNAL":
            raise ValueError(
                f"{qualified_name} exists but was not registered by this warehouse"
            )
        return True

    def _namespace(self, layer: str) -> str:
        if self.catalog is None:
            raise ValueError("this warehouse has no catalog")
        return f"{quoted(self.catalog)}.{quoted(self.schema_of(layer))}"

    def _create_schema(self, layer: str) -> None:
        location = literal(f"{self.root}/{self.schema_of(layer)}")
        self.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {self._namespace(layer)} LOCATION {location}"
        )
