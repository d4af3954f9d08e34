"""Item co-occurrence counts for market basket analysis."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierflow.operators.skew import find_hot_keys, salted_join
from tierflow.sources.scratch import StagingTable, materialize

# Baskets with more distinct items than this are expanded into pairs in chunks of this size.
LONG_BASKET_THRESHOLD = 32


def find_frequent_pairs(baskets: DataFrame) -> DataFrame:
    """Return the item pairs (`item_a` < `item_b`) that co-occur in at least two baskets.

    `baskets` has a single array column; duplicate and null items are ignored. The result has each pair's
    basket count (`baskets`), `support`, `confidence` of a -> b and `lift`.

    Counts are exact, but pair enumeration is kept small: identical baskets are deduplicated and weighted, pairs
    are aggregated map-side, and each item's longest basket is probed instead of expanded.
    """
    itemsets = baskets.toDF("items").selectExpr(
        "sort_array(array_distinct(array_compact(items))) AS items"
    )
    weighted = itemsets.groupBy("items").agg(F.expr("count(*) AS weight"))
    weighted, metrics = StagingTable("baskets").save(
        weighted.selectExpr(
            "*", "array_size(items) AS size", "monotonically_increasing_id() AS basket"
        ),
        total="coalesce(sum(if(size > 0, weight, NULL)), 1)",
        longest="coalesce(max(size), 0)",
    )
    short_basket_items = weighted.where(f"size <= {LONG_BASKET_THRESHOLD}").selectExpr(
        "*", "posexplode(items) AS (position, item_a)"
    )
    short_basket_pairs = short_basket_items.selectExpr(
        "item_a", "explode(slice(items, position + 2, size)) AS item_b", "weight"
    )
    if metrics["longest"] > LONG_BASKET_THRESHOLD:
        pairs = _count_pairs_with_long_baskets(
            short_basket_pairs, weighted.where(f"size > {LONG_BASKET_THRESHOLD}")
        )
    else:
        pairs = _count_pairs(short_basket_pairs)
    pairs = materialize(pairs.where("baskets >= 2"), "pairs")

    item_counts = (
        weighted.selectExpr("explode(items) AS item", "weight")
        .groupBy("item")
        .sum("weight")
    )
    with_count_a = salted_join(
        pairs,
        item_counts.toDF("item_a", "held_a"),
        ["item_a"],
        find_hot_keys(pairs, ["item_a"]),
    )
    with_counts = salted_join(
        with_count_a,
        item_counts.toDF("item_b", "held_b"),
        ["item_b"],
        find_hot_keys(pairs, ["item_b"]),
    )
    return with_counts.selectExpr(
        "item_a",
        "item_b",
        "baskets",
        f"baskets / {metrics['total']} AS support",
        "baskets / held_a AS confidence",
        f"(baskets / held_a) / (held_b / {metrics['total']}) AS lift",
    )


def _count_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("item_a", "item_b").agg(F.expr("sum(weight) AS baskets"))


def _count_pairs_with_long_baskets(
    short_basket_pairs: DataFrame, long_baskets: DataFrame
) -> DataFrame:
    """Count `short_basket_pairs` together with the pairs in `long_baskets`.

    A pair that occurs at least twice is still generated if one basket containing its first item is skipped. Each
    item's longest basket of weight 1 is therefore not expanded, only probed for the candidate pairs found elsewhere.
    """
    basket_items = long_baskets.selectExpr(
        "basket", "weight", "size", "posexplode(items) AS (position, item)"
    )
    basket_items = materialize(
        basket_items.selectExpr("*", f"position DIV {LONG_BASKET_THRESHOLD} AS chunk"),
        "lines",
    )
    skipped_baskets = (
        basket_items.where("weight = 1")
        .groupBy("item")
        .agg(F.expr("max_by(basket, (size, basket)) AS spared"))
    )

    chunk_keys = ["basket", "chunk"]
    chunks = basket_items.groupBy(*chunk_keys).agg(
        F.expr("collect_list(item) AS partners")
    )
    long_basket_pairs = (
        salted_join(
            basket_items,
            skipped_baskets,
            ["item"],
            find_hot_keys(basket_items, ["item"]),
            "left",
        )
        .where("basket IS DISTINCT FROM spared")
        .selectExpr(
            "basket",
            "item",
            "weight",
            f"explode(sequence(chunk, (size - 1) DIV {LONG_BASKET_THRESHOLD})) AS chunk",
        )
        # Force a sort-merge join: unlike a broadcast, shuffling by chunk distributes one basket's pairs across tasks.
        .join(chunks.hint("merge"), chunk_keys)
        .selectExpr("item AS item_a", "explode(partners) AS item_b", "weight")
        .where("item_a < item_b")
    )
    pairs = materialize(
        _count_pairs(short_basket_pairs.union(long_basket_pairs)), "candidates"
    )

    probes = salted_join(
        pairs,
        skipped_baskets.toDF("item_a", "basket"),
        ["item_a"],
        find_hot_keys(pairs, ["item_a"]),
        "left",
    )
    join_keys = ["basket", "item_b"]
    membership = basket_items.selectExpr("basket", "item AS item_b", "1 AS in_spared")
    joined = salted_join(
        probes, membership, join_keys, find_hot_keys(probes, join_keys), "left"
    )
    return joined.selectExpr(
        "item_a", "item_b", "baskets + coalesce(in_spared, 0) AS baskets"
    )
