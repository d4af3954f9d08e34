"""Helpers shared by the corpus operators. A corpus is a DataFrame with an integer `doc_id` and a `text` column."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tierflow.operators.running import (
    ALL_KEYS_HOT,
    RunningAggregate,
    with_running_aggregates,
)
from tierflow.sources.scratch import materialize_lookup

# Join key that distinguishes rows with null or duplicate ids by their text hash. The struct makes it null-safe.
ROW_KEY = "named_struct('id', bigint(doc_id), 'text', xxhash64(string(text)))"


def select_texts(docs_df: DataFrame) -> DataFrame:
    """Select only `doc_id` and `text`, so other columns are pruned and cannot collide with temporary columns."""
    return docs_df.selectExpr("bigint(doc_id) AS doc_id", "string(text) AS text")


def filter_by_ids(docs_df: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Return the rows whose `doc_id` is in `ids_df`, using a null-safe semi join."""
    return _join_on_doc_id(docs_df, ids_df, "left_semi")


def exclude_ids(docs_df: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Return the rows whose `doc_id` is not in `ids_df`, using a null-safe anti join."""
    return _join_on_doc_id(docs_df, ids_df, "left_anti")


def with_prefix_sum(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value: str,
    output_col: str,
) -> DataFrame:
    """Add the sum of `value` over preceding rows, per key or globally, without moving them to one partition.

    A `value` of 1 gives zero-based row numbers.
    """
    keyed_df = df.selectExpr("*", "true AS _all")
    summed_df = with_running_aggregates(
        keyed_df,
        keys or ["_all"],
        order_by,
        {"_before": RunningAggregate("sum", value)},
        ALL_KEYS_HOT,
    )
    return summed_df.selectExpr(
        "* EXCEPT (_all, _before)", f"coalesce(_before, 0) AS {output_col}"
    )


def _join_on_doc_id(docs_df: DataFrame, ids_df: DataFrame, how: str) -> DataFrame:
    lookup_df = materialize_lookup(ids_df.select("doc_id"), "ids")
    return docs_df.join(
        lookup_df, docs_df["doc_id"].eqNullSafe(lookup_df["doc_id"]), how
    )
