"""Bloom filter prefiltering, which separates the few rows that need a shuffle by key from the many that do not.

Only key columns are shuffled to find the relevant keys, which are then broadcast as a Bloom filter of bounded
size. The filter has no false negatives, and false positives only cause extra rows to be shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierflow.frames import input_bytes, union_by_name
from tierflow.functions.sql import quoted
from tierflow.sources.scratch import materialize

# Inputs below this size are shuffled in full, which is cheaper than the jobs that build the Bloom filter.
PREFILTER_THRESHOLD_SETTING = "spark.tierflow.screenedBytes"
_DEFAULT_PREFILTER_THRESHOLD_BYTES = 4 << 20

# Each key sets three bits in one of 2^19 words, for a false positive rate of about 5% at five million keys.
_WORD_BITS = 19


def should_prefilter(rows: DataFrame, target_df: DataFrame | None = None) -> bool:
    """Return whether either input is large enough to justify building a Bloom filter."""
    threshold_bytes = int(
        rows.sparkSession.conf.get(
            PREFILTER_THRESHOLD_SETTING, str(_DEFAULT_PREFILTER_THRESHOLD_BYTES)
        )
    )
    return any(
        input_bytes(df) >= threshold_bytes for df in (rows, target_df) if df is not None
    )


class KeyScreen:
    """A Bloom filter built from `keys`, which must contain only key columns. Null is treated like any other value."""

    def __init__(self, keys: DataFrame):
        hash_expr = f"xxhash64({', '.join(f'CAST({quoted(name)} AS {data_type})' for name, data_type in keys.dtypes)})"
        self._word = f"shiftrightunsigned({hash_expr}, {64 - _WORD_BITS})"
        self._bits = " | ".join(
            f"shiftleft(1L, int(shiftright({hash_expr}, {shift}) & 63))"
            for shift in (0, 6, 12)
        )
        bitset_df = keys.groupBy(F.expr(f"{self._word} AS _word")).agg(
            F.expr(f"bit_or({self._bits}) AS _bits")
        )
        self._words = F.broadcast(materialize(bitset_df, "screen"))

    @classmethod
    def of_repeated(cls, keys: Sequence[str], *dfs: DataFrame | None) -> "KeyScreen":
        """Build a filter of the keys that appear more than once in the union of `dfs`."""
        key_columns = [quoted(key) for key in keys]
        all_keys_df = union_by_name(
            df.select(*key_columns) for df in dfs if df is not None
        )
        return cls(
            all_keys_df.groupBy(*key_columns)
            .agg(F.expr("count(*) AS _rows"))
            .where("_rows > 1")
            .drop("_rows")
        )

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split `rows` into possible matches and definite non-matches. Rows with the same key stay together."""
        joined_df = rows.join(self._words, F.expr(f"{self._word} = _word"), "left")
        might_contain = f"(coalesce(_bits, 0L) & ({self._bits})) = ({self._bits})"
        return joined_df.where(might_contain).drop("_word", "_bits"), joined_df.where(
            f"NOT ({might_contain})"
        ).drop("_word", "_bits")
