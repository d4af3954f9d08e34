"""Data skew handling: hot key detection, salted joins and repartitioning."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierflow.frames import input_bytes, union_by_name
from tierflow.functions.sql import array_of, identifier_list, quoted, struct_of
from tierflow.session import get_parallelism

# A SQL predicate on key columns that selects the hot keys to split across tasks; None if there are none.
HotKeyPredicate = str | None

# A key is only considered hot if its row count exceeds this setting.
HOT_KEY_ROWS_SETTING = "spark.tierflow.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 100_000

SALT = "_salt"

_SAMPLED_ROWS_PER_HOT_KEY = 100

# Approximate size of a compressed record on disk.
_BYTES_PER_ROW = 40

# Inputs between these sizes per core are worth repartitioning before parsing.
_MIN_BYTES_PER_TASK = 128 << 10
_BYTES_PER_SCAN_TASK = 2 << 20


def find_hot_keys(
    df: DataFrame,
    keys: Sequence[str],
    derive: Callable[[DataFrame], DataFrame] | None = None,
) -> HotKeyPredicate:
    """Return a predicate for keys that exceed one task's share of `df`. There are fewer such keys than tasks.

    The predicate only affects partitioning, never query results. Detection therefore uses a small sample and is
    skipped for inputs Spark knows are small, and `df` may be a cheaper proxy for the real input, such as a
    table before deduplication. If the keys are expensive to compute, `derive` computes them on the sample only.
    """
    return _build_hot_key_predicates([df], [keys], derive)[0]


def find_hot_keys_by_column(
    dfs: Sequence[DataFrame], columns: Sequence[str]
) -> dict[str, HotKeyPredicate]:
    """Like `find_hot_keys`, but check several columns in one pass, each across the DataFrames that contain it."""
    return dict(
        zip(columns, _build_hot_key_predicates(dfs, [[name] for name in columns], None))
    )


def _build_hot_key_predicates(
    dfs: Sequence[DataFrame],
    key_lists: Sequence[Sequence[str]],
    derive: Callable[[DataFrame], DataFrame] | None,
) -> list[HotKeyPredicate]:
    spark = dfs[0].sparkSession
    row_threshold = int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)))
    if sum(map(input_bytes, dfs)) < row_threshold * _BYTES_PER_ROW:
        return [None] * len(key_lists)

    sample_fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / max(row_threshold, 1))
    parallelism = get_parallelism(spark)
    hash_exprs = [f"xxhash64({identifier_list(keys)})" for keys in key_lists]

    def sample_key_hashes(df: DataFrame) -> DataFrame:
        sample_df = (
            derive(df.sample(sample_fraction, seed=0))
            if derive
            else df.sample(sample_fraction, seed=0)
        )
        key_list_indices = [
            i for i, keys in enumerate(key_lists) if set(keys) <= set(sample_df.columns)
        ]
        return sample_df.selectExpr(
            f"inline({array_of(struct_of(list_no=i, key=hash_exprs[i]) for i in key_list_indices)})"
        )

    counts = (
        union_by_name(map(sample_key_hashes, dfs))
        .groupingSets([["list_no", "key"], ["list_no"]], "list_no", "key")
        .count()
    )
    top_counts = (
        counts.where(f"count > {row_threshold * sample_fraction}")
        .orderBy(F.desc("count"))
        .take(parallelism * len(key_lists))
    )
    totals = {
        list_no: count for list_no, key_hash, count in top_counts if key_hash is None
    }
    hot_key_hashes: list[list[str]] = [[] for _ in key_lists]
    for list_no, key_hash, count in top_counts:
        if key_hash is not None and count * parallelism > totals.get(list_no, 0):
            hot_key_hashes[list_no].append(str(key_hash))
    return [
        f"{hash_expr} IN ({', '.join(hashes)})" if hashes else None
        for hash_expr, hashes in zip(hash_exprs, hot_key_hashes)
    ]


def get_salt_bucket_count(spark: SparkSession) -> int:
    """Return the number of salt buckets: several per task, since hash partitioning distributes them unevenly."""
    return 4 * get_parallelism(spark)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    hot: HotKeyPredicate,
    how: str = "inner",
) -> DataFrame:
    """Inner or left join to a `lookup_df` with few rows per key, salting `hot` keys to spread them across all tasks."""
    if how not in ("inner", "left"):
        raise ValueError(f"a salted join is 'inner' or 'left', not {how!r}")
    if hot is None:
        return df.join(lookup_df, list(keys), how)
    salted_df, replicated_lookup_df = with_salts(df, lookup_df, hot)
    return salted_df.join(replicated_lookup_df, [*keys, SALT], how).drop(SALT)


def with_salts(
    df: DataFrame, lookup_df: DataFrame, hot: str
) -> tuple[DataFrame, DataFrame]:
    """Add `SALT` to both sides. Each row of a hot key gets one salt, and its lookup rows are replicated for every salt.

    The salt is a hash of the row rather than a random number, so a retried task sends each row to the
    same partition. Exact duplicates get the same salt, so they should be collapsed first.
    """
    salt_count_expr = f"if({hot}, {get_salt_bucket_count(df.sparkSession)}, 1)"
    salted_df = df.selectExpr(
        "*",
        f"pmod(xxhash64({identifier_list(df.columns)}), {salt_count_expr}) AS {SALT}",
    )
    return salted_df, lookup_df.selectExpr(
        "*", f"explode(sequence(0L, {salt_count_expr} - 1L)) AS {SALT}"
    )


def repartition_unless_skewed(
    df: DataFrame, keys: Sequence[str], hot: HotKeyPredicate
) -> DataFrame:
    """Repartition by `keys` once so that downstream steps need no further shuffle.

    If there are hot keys, `df` is returned unchanged and each step pre-aggregates or splits them itself.
    """
    return df.repartition(*map(quoted, keys)) if hot is None else df


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition an input whose scan would use only a few cores. Call this before expensive per-row work."""
    if df.isStreaming:
        return df
    size_bytes = input_bytes(df)
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(size_bytes // _MIN_BYTES_PER_TASK, num_cores)
    return (
        df.repartition(num_partitions)
        if num_partitions > 2 and size_bytes < num_cores * _BYTES_PER_SCAN_TASK
        else df
    )
