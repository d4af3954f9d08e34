"""Lossless type widening without reloading data.

All layers store fields as the raw source strings. The narrowest types compatible with every drop so far are stored
alongside the bronze table and applied on read. A type only widens from int to bigint or double, from date to
timestamp, or to string. A column widened to string returns exactly the original source values.
"""

from collections.abc import Collection, Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from tierflow.functions.csv_fields import (
    cast_to_inferred_type,
    lossless_types,
    narrowest_type,
    split_fields,
    type_mask,
    typed_value,
)
from tierflow.functions.sql import quoted
from tierflow.sources.csv_files import infer_compatible_types, stream_fields
from tierflow.sources.streamed import DropTable
from tierflow.sources.versions import VersionPointer

# Holds any fields beyond the known columns, for example when the source adds a column.
SURPLUS_FIELDS = "surplus_fields"

_CORRUPT_RECORD_COLUMN = "_ragged_line"


def stream_raw_csv(
    spark: SparkSession,
    folder: str,
    types: Mapping[str, str],
    fixed_type_columns: Collection[str],
) -> DataFrame:
    """Stream a CSV folder as string columns mapped by position, with any extra fields in `SURPLUS_FIELDS`.

    Only `fixed_type_columns` are cast at ingestion. If a value is invalid for its column's type,
    the raw string is preserved in `<name>_text`.
    """
    column_exprs = [
        f"{cast_to_inferred_type(quoted(n), types[n] if n in fixed_type_columns else 'string')} AS {quoted(n)}"
        for n in types
    ]
    invalid_value_exprs = [
        f"if({typed_value(quoted(name), types[name])} IS NULL, {quoted(name)}, NULL) AS {quoted(f'{name}_text')}"
        for name in fixed_type_columns
    ]
    surplus_expr = f"nullif(filter({split_fields(_CORRUPT_RECORD_COLUMN)}, (field, position) -> position >= {len(types)}), array())"
    raw_df = stream_fields(spark, folder, types, _CORRUPT_RECORD_COLUMN)
    return raw_df.selectExpr(
        *column_exprs, *invalid_value_exprs, f"{surplus_expr} AS {SURPLUS_FIELDS}"
    )


class WidenedTypes:
    """The types applied on read to the string columns of a bronze table and its downstream tables.

    A table ingested without type widening has no recorded types and is read with its stored schema.
    """

    def __init__(self, bronze: DropTable):
        self._bronze = bronze
        self._pointer = VersionPointer(bronze.spark, f"{bronze.path}/_types")

    @property
    def current(self) -> dict[str, str]:
        return self._pointer.value.get("current", {})

    @property
    def first(self) -> dict[str, str]:
        """The types recorded by the first run."""
        return self._pointer.value.get("first", {})

    def columns(self, names: Iterable[str]) -> list[str]:
        """Return SQL expressions that cast the given stored columns to their current types."""
        return [
            f"{cast_to_inferred_type(quoted(name), self.current.get(name, 'string'))} AS {quoted(name)}"
            for name in names
        ]

    def applied_to(self, df: DataFrame) -> DataFrame:
        return df.selectExpr(*self.columns(df.columns)) if self.current else df

    def widen(self, declared_types: Mapping[str, str]) -> None:
        """Widen the types to fit new drops. String columns and columns without values keep their declared types."""
        last_processed_drop = self._pointer.value.get("last_drop", 0)
        widenable_types = {
            name: data_type
            for name, data_type in declared_types.items()
            if data_type != "string"
        }
        if not widenable_types or last_processed_drop == self._bronze.last_drop:
            return
        compatible_masks = dict(self._pointer.value.get("fitting", {}))
        for name, mask in infer_compatible_types(
            self._bronze.read(last_processed_drop).select(
                *map(quoted, widenable_types)
            ),
            lossless_types,
        ).items():
            # Exclude double for id columns, since it would make the ids `7` and `7.0` indistinguishable.
            compatible_masks[name] = mask & compatible_masks.get(
                name, ~type_mask("double") if name.endswith("_id") else ~0
            )
        current_types = widenable_types | {
            name: narrowest_type(mask) for name, mask in compatible_masks.items()
        }
        drop_no = self._bronze.last_drop
        self._pointer.publish(
            dict(
                last_drop=drop_no,
                fitting=compatible_masks,
                first=self.first or current_types,
                current=current_types,
            )
        )
