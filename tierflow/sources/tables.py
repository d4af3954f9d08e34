"""Partitioned Parquet tables with atomic commits through a version pointer.

Spark cannot overwrite a path that it is reading, so every write goes to a new folder and becomes visible only
when the pointer references it. A read is a single scan of the referenced folders::

    <table>/write-1-5e2a/_part=0/*.parquet
    <table>/write-2-c07f/_part=1/*.parquet
    <table>/versions/0000000/0000000002.json

Concurrent writers are not supported.
"""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tierflow.frames import observe_metrics, small_frame, union_by_name
from tierflow.functions.sql import empty_query, quoted
from tierflow.session import allow_unsorted_writes
from tierflow.sources.files import FileSystem, UniqueFolder
from tierflow.sources.versions import VersionPointer

# Optional flag columns for rewrites; neither is stored. IS_NEW marks inserted rows, so the row count can be
# tracked. IS_FINAL marks rows that will never change again; they are stored separately and not reread.
IS_NEW = "_is_new"
IS_FINAL = "_is_final"

# The partition that holds the rows flagged with IS_FINAL.
FINAL_PARTITION = "final"

_PARTITION_COLUMN = "_part"

# Tables are rewritten often, so keep their files compact: delta encoding for ids and timestamps, then zstd.
# Smaller row groups keep the compressed files splittable.
COMPRESSED_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.writer.version": "v2",
    "parquet.block.size": str(32 << 20),
}

# Writes that skip the shuffle accumulate small files. These thresholds determine when they are compacted.
_SMALL_FILES_PER_PARTITION = 32
_SMALL_FILE_BYTES = 4 << 20

# New rows skip the shuffle if their partition averages at least this many rows per task.
_LEAST_ROWS_PER_FILE = 10_000


@dataclass(frozen=True)
class _TableState:
    schema: dict | None = None
    folders: Sequence[str] = ()
    partition_by: str | None = None
    row_count: int | None = 0
    progress: int | None = None
    high_water_mark: str | None = None


class Table:
    """A snapshot of the table at `path`, as of this instance's creation or its latest write.

    Replaced files are retained for readers of older versions and listed by `expired_paths`. With `tidy`, an instance
    deletes its own files as soon as it replaces them, which suits long-running streams. Instances that share `own`
    record their writes in it, so that any of them can reclaim the space with `free_storage`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        write_options: Mapping[str, str] | None = None,
        tidy: bool = False,
        own: dict[str, UniqueFolder] | None = None,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.tidy = tidy
        self._write_options = {**COMPRESSED_PARQUET_OPTIONS, **(write_options or {})}
        self._pointer = VersionPointer(spark, f"{self.path}/versions")
        self._state = _TableState(**self._pointer.value)
        self._own = {} if own is None else own
        self._notes_writes = tidy or own is not None

    @property
    def exists(self) -> bool:
        return self._state.schema is not None

    @property
    def version(self) -> int:
        return self._pointer.number

    @property
    def progress(self) -> int | None:
        """The last drop or batch that the writer processed, committed atomically with the data."""
        return self._state.progress

    @property
    def high_water_mark(self) -> str | None:
        """The maximum stored timestamp in the `changed_at` column passed to `rewrite`, as an ISO string."""
        return self._state.high_water_mark

    @property
    def schema(self) -> StructType:
        if not self.exists:
            raise FileNotFoundError(f"no table at {self.path}")
        return StructType.fromJson(self._state.schema)

    def has_reached(self, progress: int) -> bool:
        """Return whether the given drop or batch has already been committed."""
        return self.progress is not None and progress <= self.progress

    def count(self) -> int:
        """Return the row count, without a scan if every write recorded how many rows it added."""
        return (
            self.read().count()
            if self._state.row_count is None
            else self._state.row_count
        )

    def folders(self, partitions: Collection[str] | None = None) -> list[str]:
        """Return the folder paths of the whole table, or of the given partitions."""
        selected = [
            name
            for name in self._state.folders
            if partitions is None or _parse_partition(name) in partitions
        ]
        return [f"{self.path}/{name}" for name in selected]

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        schema = self.schema
        folders = self.folders(partitions)
        return (
            self.spark.read.schema(schema).parquet(*folders)
            if folders
            else small_frame(self.spark, [], schema)
        )

    def as_sql(self) -> str:
        """Return a SQL query equivalent to `read`, for use in a view definition."""
        pattern = f"{self.path}/{{{','.join(self._state.folders)}}}"
        return (
            f"SELECT * FROM parquet.{quoted(pattern)}"
            if self._state.folders
            else empty_query(self.schema)
        )

    def replace(self, rows: DataFrame) -> int:
        """Overwrite the whole table and return its row count."""
        return self._add_to(_TableState(), rows, None)

    def append(self, rows: DataFrame, progress: int | None = None) -> int:
        """Append to an unpartitioned table, creating it if needed, and return the number of rows added."""
        self._check_fit(rows, None)
        return self._add_to(self._state, rows, progress)

    def partitions_for(
        self, rows: DataFrame, partition_by: str, and_later: bool = False
    ) -> "Partitions":
        """Return the partitions that `rows` map to under the integer SQL expression `partition_by`.

        With `and_later`, return all existing partitions from the lowest of those onward instead.
        """
        partition_values = rows.selectExpr(f"collect_set({partition_by})").first()[0]
        if and_later and partition_values:
            min_partition = min(partition_values)
            partition_values = [
                name
                for name in map(_parse_partition, self._state.folders)
                if int(name) >= min_partition
            ]
        return Partitions(self, frozenset(map(str, partition_values)), partition_by)

    def changed_since(self, version: int) -> "Partitions":
        """Return the non-empty partitions written after `version`."""
        changed_folders = [
            name for name in self._state.folders if _parse_version(name) > version
        ]
        return Partitions(
            self,
            frozenset(map(_parse_partition, changed_folders)),
            self._state.partition_by or "0",
        )

    def rewrite(
        self,
        target: "Partitions",
        rows: DataFrame | None,
        progress: int | None,
        changed_at: str | None,
        in_place: DataFrame | None = None,
    ) -> None:
        """Overwrite the `target` partitions with `rows` and `in_place`, creating the table if needed.

        `rows` is shuffled by partition. `in_place` is written without a shuffle because it is already clustered,
        for example when it was read from a table with the same partitioning.
        """
        if in_place is not None and self._has_many_small_files(target.names):
            rows = union_by_name([rows, in_place])
            in_place = None
        if in_place is not None:
            allow_unsorted_writes(self.spark)
        partitioned_df = union_by_name(
            [
                (
                    None
                    if rows is None
                    else _with_partition(rows, target.partition_by).hint(
                        "rebalance", _PARTITION_COLUMN
                    )
                ),
                (
                    None
                    if in_place is None
                    else _with_partition(in_place, target.partition_by)
                ),
            ]
        )
        rows = partitioned_df.drop(_PARTITION_COLUMN)
        self._check_fit(rows, target.partition_by)
        previous_state = self._state
        folder = self._new_folder()

        def save(df: DataFrame) -> None:
            df.drop(IS_NEW, IS_FINAL).write.options(**self._write_options).partitionBy(
                _PARTITION_COLUMN
            ).parquet(folder.path)

        metrics = observe_metrics(
            save,
            partitioned_df,
            written="count(*)",
            added=f"count_if({IS_NEW})" if IS_NEW in rows.columns else "bigint(NULL)",
            latest=(
                f"string(max({quoted(changed_at)}))" if changed_at else "string(NULL)"
            ),
        )
        written = [
            f"{folder.name}/{path.rpartition('/')[2]}"
            for path in folder.glob(f"{folder.path}/{_PARTITION_COLUMN}=*")
        ]
        retained = [
            name
            for name in previous_state.folders
            if _parse_partition(name) not in target.names
        ]
        counts = (
            (previous_state.row_count, metrics["added"])
            if retained
            else (metrics["written"],)
        )
        row_count = None if None in counts else sum(counts)
        watermark = max(
            filter(
                None,
                [
                    previous_state.high_water_mark if retained else None,
                    metrics["latest"],
                ],
            ),
            default=None,
        )
        self._publish(
            _TableState(
                _get_storage_schema(rows),
                retained + written,
                target.partition_by,
                row_count,
                progress,
                watermark,
            )
        )

    def drop(self) -> None:
        """Drop the table if it exists."""
        if self.exists:
            self._publish(_TableState())

    def expired_paths(self) -> list[str]:
        """Return the expired folders and old version files, which only readers of older versions need."""
        return self.expired_folders() + self._pointer.earlier_files()

    def expired_folders(self) -> list[str]:
        """Return the folders of replaced or failed writes, excluding any write that may still be in progress."""
        fs = FileSystem(self.spark, self.path)
        current_folders = set(self._state.folders)
        expired = []
        in_use = {name.partition("/")[0] for name in current_folders}
        for path in fs.glob(f"{self.path}/write-*"):
            write_folder = path.rpartition("/")[2]
            if write_folder in in_use:
                partition_paths = fs.glob(f"{path}/{_PARTITION_COLUMN}=*")
                expired += [
                    p
                    for p in partition_paths
                    if f"{write_folder}/{p.rpartition('/')[2]}" not in current_folders
                ]
            elif _parse_version(write_folder) <= self.version:
                expired.append(path)
        return expired

    def free_storage(self) -> int:
        """Delete the expired folders written by the current run and return the number of bytes freed."""
        freed_bytes, in_use = 0, {}
        for name in self._state.folders:
            write_folder, _, partition_folder = name.partition("/")
            in_use.setdefault(write_folder, set()).add(partition_folder)
        for name, folder in list(self._own.items()):
            if _parse_version(name) <= self.version:
                size_before = folder.size()
                if name in in_use:
                    folder.remove_subfolders_but(in_use[name])
                else:
                    self._own.pop(name).remove()
                freed_bytes += size_before - folder.size()
        return freed_bytes

    def stored_rows(self) -> int:
        """Count the rows in all of the table's data files, including expired ones."""
        write_paths = FileSystem(self.spark, self.path).glob(f"{self.path}/write-*")
        return (
            self.spark.read.schema(StructType())
            .parquet(*write_paths, recursiveFileLookup=True)
            .count()
            if write_paths
            else 0
        )

    def _has_many_small_files(self, partitions: Collection[str]) -> bool:
        usage = map(FileSystem(self.spark, self.path).usage, self.folders(partitions))
        return (
            sum(
                file_count - size // _SMALL_FILE_BYTES - _SMALL_FILES_PER_PARTITION
                for file_count, size in usage
            )
            > 0
        )

    def _new_folder(self) -> UniqueFolder:
        folder = UniqueFolder(self.spark, self.path, f"write-{self.version + 1}")
        if self._notes_writes:
            self._own[folder.name] = folder
        return folder

    def _add_to(
        self, before: _TableState, rows: DataFrame, progress: int | None
    ) -> int:
        folder = self._new_folder()

        def save(df: DataFrame) -> None:
            df.write.options(**self._write_options).parquet(folder.path)

        added_count = observe_metrics(save, rows, added="count(*)")["added"]
        folders = (
            [*before.folders, folder.name]
            if added_count or not before.folders
            else before.folders
        )
        self._publish(
            _TableState(
                _get_storage_schema(rows),
                folders,
                row_count=before.row_count + added_count,
                progress=progress,
            )
        )
        return added_count

    def _check_fit(self, rows: DataFrame, partition_by: str | None) -> None:
        if self.exists and partition_by != self._state.partition_by:
            raise ValueError(
                f"{self.path} is partitioned by {self._state.partition_by}, not by {partition_by}"
            )
        incoming_schema = StructType.fromJson(_get_storage_schema(rows)).simpleString()
        if self.exists and incoming_schema != self.schema.simpleString():
            raise ValueError(
                f"{self.path} holds {self.schema.simpleString()}, not {incoming_schema}"
            )

    def _publish(self, state: _TableState) -> None:
        self._pointer.publish(asdict(state))
        self._state = state
        if self.tidy:
            for name in self._own.keys() - {
                folder.partition("/")[0] for folder in state.folders
            }:
                self._own.pop(name).remove()


@dataclass(frozen=True)
class Partitions:
    """A subset of a table's partitions to read and then overwrite. Other partitions are neither read nor written."""

    table: Table
    names: frozenset[str]
    partition_by: str

    def read(self) -> DataFrame | None:
        """Read these partitions, or return None if the table does not exist yet."""
        return self.table.read(self.names) if self.table.exists else None

    def replace(
        self,
        rows: DataFrame | None,
        progress: int | None = None,
        changed_at: str | None = None,
        in_place: DataFrame | None = None,
    ) -> None:
        self.table.rewrite(self, rows, progress, changed_at, in_place)

    def split_grouped(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split rows into those to shuffle and those to write `in_place` (partitions with enough rows per task)."""
        task_partitions_df = rows.selectExpr(
            f"{self.partition_by} AS part", "spark_partition_id() AS task"
        )
        avg_rows_df = (
            task_partitions_df.groupBy("part", "task")
            .count()
            .groupBy("part")
            .agg(F.expr("avg(count) AS rows"))
        )
        clustered_partitions = [
            row.part
            for row in avg_rows_df.where(f"rows >= {_LEAST_ROWS_PER_FILE}").collect()
        ]
        is_clustered = (
            F.coalesce(
                F.expr(self.partition_by).isin(clustered_partitions), F.lit(False)
            )
            if clustered_partitions
            else F.lit(False)
        )
        return rows.where(~is_clustered), rows.where(is_clustered)

    def of(self, table: Table) -> "Partitions":
        """Return the corresponding partitions of another table with the same partitioning."""
        return replace(self, table=table)


def _with_partition(rows: DataFrame, partition_by: str) -> DataFrame:
    is_final = IS_FINAL if IS_FINAL in rows.columns else "false"
    return rows.selectExpr(
        "*",
        f"if({is_final}, '{FINAL_PARTITION}', string({partition_by})) AS {_PARTITION_COLUMN}",
    )


def _parse_partition(folder: str) -> str:
    """Return a folder's partition value. An unpartitioned table is treated as the single partition 0."""
    return folder.partition("=")[2] or "0"


def _parse_version(folder: str) -> int:
    return int(folder.split("-")[1])


def _get_storage_schema(rows: DataFrame) -> dict:
    return (
        StructType(
            [field for field in rows.schema if field.name not in (IS_NEW, IS_FINAL)]
        )
        .toNullable()
        .jsonValue()
    )
