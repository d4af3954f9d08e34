"""Exact self-join of documents on the Jaccard similarity of their word shingles, using T-occurrence search.

A set of n shingles can only match sets that occur in at least T = threshold * n of its posting lists.

1. Deduplicate identical shingle sets, so that each is searched once.
2. Prefilter by counting a fixed range of shingle hashes over the corpus. A set with more than n - T shingles in
   that range that are unique to it cannot match. This prunes most documents at a fraction of the indexing cost.
3. Index the remaining sets in full. Each skips its T - 1 longest posting lists, which cover any boilerplate, so
   two matching sets must share one of their short lists. The minimum id in a short list is its *anchor*, and a
   set's anchors are its blocking keys.
4. In a hot block, sets close enough to the block's majority set are guaranteed to match each other by the
   triangle inequality. Links within such a *clique* are counted without a search.
5. Split large blocks into slices, where each pair of slices is a *tile* of bounded size. A task searches a tile
   with DivideSkip and returns a spanning forest and link counts, never the matching pairs.
6. Merge the forests with connected components.

Memory per task is bounded regardless of skew, and run time is linear in the number of exact and close duplicates.
Texts near the threshold are searched against their whole group, with the work distributed evenly across tasks.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierflow.frames import small_frame
from tierflow.llm.corpus import select_texts, filter_by_ids
from tierflow.llm.occurrence_search import InvertedIndex
from tierflow.llm.tokens import BY_SPACE, hash_words, iter_chunks, mix64, hash_shingles
from tierflow.operators.graph import connected_components
from tierflow.operators.skew import find_hot_keys
from tierflow.session import get_parallelism
from tierflow.sources.scratch import StagingTable, materialize_lookup, materialize

SETS_PER_SLICE = 128
_SHINGLES_PER_SLICE = 1_000_000

# The prefilter samples the fraction of shingles that a matching set may leave unshared, plus this margin.
_SCREEN_MARGIN = Fraction(12, 100)

# Posting lists are partitioned by set size, into classes that each span this factor.
_SIZE_CLASS_RATIO = 1.5

_FOREST_SCHEMA = "doc_id long, root long, n_links long"


def jaccard_components(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    sets_per_slice: int = SETS_PER_SLICE,
) -> DataFrame:
    """Link documents whose sets of `width`-word shingles have a Jaccard similarity of at least `threshold`.

    Returns one row per `doc_id` with `n_shingles`, `component_id` (the minimum id in its connected component),
    `n_links` (the number of matching documents) and `n_rows` (the number of input rows with that id). Words are
    split on ASCII whitespace with A-Z lowercased, and shingles are compared by 64-bit hash.

    A text shorter than `width` words is one shingle. A null or blank text has no shingles and matches nothing.
    Rows with the same id, including null, form one document, represented by their largest set. A document with a
    null id only matches identical sets. Empty input gives an empty result.
    """
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "the width must be at least 1 and the threshold above 0 and at most 1"
        )
    similarity = Fraction(threshold).limit_denominator(10**6)
    texts = select_texts(docs)
    staging = StagingTable("documents")
    sampled_sets, _ = staging.save(
        _build_shingle_sets(texts, width, 1 - similarity + _SCREEN_MARGIN)
    )
    doc_sets = (
        sampled_sets.groupBy("doc_id")
        .agg(
            F.expr("max(struct(n_shingles, fingerprint)) AS largest"),
            F.expr("count(*) AS n_rows"),
        )
        .select("doc_id", "largest.*", "n_rows")
    )
    sets = materialize(_deduplicate_sets(doc_sets, sampled_sets, similarity), "sets")
    doc_sets, _ = staging.save(doc_sets)

    candidates = sets.where("may_link AND doc_id IS NOT NULL")
    full_sets = _build_shingle_sets(
        filter_by_ids(texts, candidates), width, Fraction(1)
    ).drop("n_shingles")
    indexed = full_sets.dropDuplicates(["doc_id", "fingerprint"]).join(
        candidates, ["doc_id", "fingerprint"]
    )
    indexed = materialize(
        indexed.select("doc_id", "n_shingles", "copies", "shingles"), "indexed"
    )

    anchors = _find_anchors(indexed, similarity)
    cliques = _find_cliques(indexed, anchors, similarity, sets_per_slice)
    tile_keys = ["anchor", "low_slice", "high_slice"]
    forests = materialize(
        _replicate_to_tiles(
            indexed,
            anchors.join(
                cliques.selectExpr("doc_id", "root AS clique"), "doc_id", "left"
            ),
            sets_per_slice,
        )
        .repartitionByRange(get_parallelism(docs.sparkSession), *tile_keys)
        .groupBy(*tile_keys)
        .applyInArrow(lambda tile: _search_tile(tile, similarity), _FOREST_SCHEMA)
        .union(cliques),
        "forests",
    )
    linked_sets = (
        sets.join(
            forests.groupBy("doc_id").agg(F.expr("sum(n_links) AS others")),
            "doc_id",
            "left",
        )
        .where("copies > 1 OR others > 0")
        .join(
            connected_components(forests.select("doc_id", "root")).toDF(
                "doc_id", "root"
            ),
            "doc_id",
            "left",
        )
        .selectExpr(
            "fingerprint",
            "coalesce(root, doc_id) AS root",
            "copies - 1 + coalesce(others, 0) AS n_links",
        )
    )
    return doc_sets.join(linked_sets, "fingerprint", "left").selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(root, doc_id) AS component_id",
        "coalesce(n_links, 0) AS n_links",
        "n_rows",
    )


def _min_overlap(similarity: Fraction) -> str:
    """Return the SQL expression for the minimum overlap T, which is also the minimum size of a matching set."""
    return f"(({similarity.numerator} * n_shingles + {similarity.denominator - 1}) div {similarity.denominator})"


def _build_shingle_sets(texts: DataFrame, width: int, share: Fraction) -> DataFrame:
    """Return each row's set size, 128-bit set `fingerprint`, and `shingles` in the lowest `share` of the hash range."""
    schema = "doc_id long, n_shingles long, fingerprint struct<high: long, low: long>, shingles array<long>"
    return texts.mapInArrow(
        partial(_shingle_batches, width, np.uint64(int(min(share, 1) * (2**64 - 1)))),
        schema,
    )


def _shingle_batches(
    width: int, greatest: np.uint64, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        sets = hash_shingles(hash_words(chunk["text"], BY_SPACE), width).distinct()
        fingerprint_halves = [
            np.diff(np.append(np.uint64(0), values).cumsum()[sets.offsets]).view(
                np.int64
            )
            for values in (sets.values, mix64(sets.values))
        ]
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_shingles": sets.sizes,
                "fingerprint": pa.StructArray.from_arrays(
                    fingerprint_halves, ["high", "low"]
                ),
                "shingles": sets.where(sets.values <= greatest).to_arrow(),
            }
        )


def _deduplicate_sets(
    doc_sets: DataFrame, sampled_sets: DataFrame, similarity: Fraction
) -> DataFrame:
    """Return one row per distinct set, with its minimum `doc_id`, `copies` count and `may_link` prefilter flag."""
    unshared_counts = (
        sampled_sets.selectExpr("fingerprint.high", "explode(shingles) AS shingle")
        .groupBy("shingle")
        .agg(F.expr("min(high) AS high"), F.expr("min(high) = max(high) AS in_one_set"))
        .where("in_one_set")
        .groupBy("high")
        .agg(F.expr("count(*) AS unshared"))
    )
    # Using half the fingerprint keeps the shuffle above small. The rare sets that collide on it bypass the prefilter.
    may_link = f"n_shingles - coalesce(unshared, 0) >= {_min_overlap(similarity)} OR count(*) OVER (PARTITION BY high) > 1"
    return (
        doc_sets.where("n_shingles > 0")
        .groupBy("fingerprint", "n_shingles")
        .agg(F.expr("min(doc_id) AS doc_id"), F.expr("count(*) AS copies"))
        .selectExpr("*", "fingerprint.high")
        .join(unshared_counts, "high", "left")
        .selectExpr(
            "doc_id", "fingerprint", "n_shingles", "copies", f"{may_link} AS may_link"
        )
    )


def _find_anchors(indexed: DataFrame, similarity: Fraction) -> DataFrame:
    """Return the `anchors` of the short posting lists that each set shares with another set.

    A posting list too long for one task is salted rather than counted, and ranks as longer than all others.
    """
    postings = indexed.selectExpr(
        "doc_id", "n_shingles", "explode(shingles) AS shingle"
    )
    is_hot = find_hot_keys(postings, ["shingle"]) or "false"
    length_expr = f"if({is_hot}, {2**62}, count(*) OVER (PARTITION BY shingle, if({is_hot}, doc_id, NULL)))"
    min_overlap = _min_overlap(similarity)
    min_class, max_class = (
        f"floor(log({_SIZE_CLASS_RATIO}D, {size}))"
        for size in (min_overlap, "n_shingles")
    )
    short_postings = materialize(
        postings.selectExpr("*", f"{length_expr} AS length")
        .where("length > 1")
        .selectExpr(
            "*",
            "row_number() OVER (PARTITION BY doc_id ORDER BY length DESC, shingle) AS place",
        )
        .where(f"place >= {min_overlap}")
        .selectExpr(
            "doc_id",
            "n_shingles",
            "shingle",
            f"explode(sequence({min_class}, {max_class})) AS size_class",
        ),
        "short-lists",
    )
    list_keys = ["shingle", "size_class"]
    list_stats = short_postings.groupBy(*list_keys).agg(
        F.expr("min(doc_id) AS anchor"), F.expr("count(*) AS sets")
    )
    return materialize(
        short_postings.join(
            materialize(list_stats.where("sets > 1").drop("sets"), "shared-lists"),
            list_keys,
        )
        .groupBy("doc_id", "n_shingles")
        .agg(F.expr("collect_set(anchor) AS anchors")),
        "anchors",
    )


def _find_cliques(
    indexed: DataFrame, anchors: DataFrame, similarity: Fraction, hot_threshold: int
) -> DataFrame:
    """Link the sets that share a hot minimum anchor and are close to that block's majority set.

    Two sets match if and only if their symmetric difference is at most (1 - threshold) / (1 + threshold) of their
    combined size. This holds if each differs from a third set by at most that fraction of its own size.
    """
    min_anchors = anchors.selectExpr("doc_id", "array_min(anchors) AS anchor")
    hot_blocks = materialize(
        min_anchors.groupBy("anchor").count().where(f"count > {hot_threshold}"),
        "crowds",
    )
    if hot_blocks.isEmpty():
        return small_frame(indexed.sparkSession, [], _FOREST_SCHEMA)
    hot_sets = materialize(
        indexed.join(
            materialize_lookup(min_anchors.join(hot_blocks, "anchor"), "in-crowds"),
            "doc_id",
        ),
        "crowded",
    )
    majority_sets = (
        hot_sets.selectExpr("anchor", "count", "explode(shingles) AS shingle")
        .groupBy("anchor", "shingle")
        .agg(F.expr("2 * count(*) > max(count) AS in_most"))
        .where("in_most")
        .groupBy("anchor")
        .agg(F.expr("collect_list(shingle) AS majority"))
    )
    numerator, denominator = similarity.as_integer_ratio()
    symmetric_diff_size = (
        "n_shingles + size(majority) - 2 * size(array_intersect(shingles, majority))"
    )
    members = materialize(
        hot_sets.join(materialize(majority_sets, "majorities"), "anchor")
        .where(
            f"({symmetric_diff_size}) * {denominator + numerator} <= n_shingles * {denominator - numerator}"
        )
        .select("doc_id", "copies", "anchor"),
        "close",
    )
    totals = members.groupBy("anchor").agg(
        F.expr("min(doc_id) AS root"), F.expr("sum(copies) AS total")
    )
    return members.join(materialize(totals, "totals"), "anchor").selectExpr(
        "doc_id", "root", "total - copies AS n_links"
    )


def _replicate_to_tiles(
    indexed: DataFrame, assignments: DataFrame, sets_per_slice: int
) -> DataFrame:
    """Replicate each set to every tile that includes its `slice` of a block.

    A block's largest clique gets dedicated slices, numbered after the `open` ones and never paired with each other.
    """
    capacity = _SHINGLES_PER_SLICE
    large_blocks = (
        assignments.selectExpr("n_shingles", "clique", "explode(anchors) AS anchor")
        .groupBy("anchor", "clique")
        .agg(
            F.expr(
                f"sum(least(greatest(n_shingles, {capacity // sets_per_slice}), {capacity})) AS load"
            )
        )
        .groupBy("anchor")
        .agg(
            F.expr("sum(load) AS load"),
            F.expr("max(struct(if(clique IS NULL, 0, load) AS load, clique)) AS main"),
        )
        .where(f"load > {capacity}")
        .selectExpr(
            "anchor",
            "main.clique AS main",
            f"ceil((load - main.load) / {capacity}) AS open",
            "main.load AS apart",
        )
    )
    slice_expr = f"if(clique = main, open + pmod(xxhash64(doc_id), ceil(apart / {capacity})), pmod(xxhash64(doc_id), open))"
    return (
        indexed.drop("n_shingles")
        .join(assignments, "doc_id")
        .selectExpr("*", "explode(anchors) AS anchor")
        .join(materialize(large_blocks, "large-blocks"), "anchor", "left")
        .fillna({"open": 1, "apart": 0})
        .where("open > 0")
        .selectExpr(
            "*",
            f"{slice_expr} AS slice",
            f"if(clique = main, open, open + ceil(apart / {capacity})) AS met",
        )
        .selectExpr("*", "explode(sequence(0L, met - 1)) AS other")
        .selectExpr(
            "* EXCEPT (clique, anchors, main, open, apart, met, other)",
            "coalesce(clique, doc_id) AS clique",
            "least(slice, other) AS low_slice",
            "greatest(slice, other) AS high_slice",
            "filter(anchors, earlier -> earlier < anchor) AS earlier_anchors",
        )
    )


def _search_tile(tile: pa.Table, similarity: Fraction) -> pa.Table:
    """Return the minimum connected id and the number of matching documents for each set with links in the tile."""
    tile = tile.sort_by("n_shingles")
    ids = tile["doc_id"].to_numpy()
    copies = tile["copies"].to_numpy()
    roots = ids.copy()
    n_links = np.zeros(len(ids), np.int64)
    for query, matches in _find_tile_links(tile, similarity):
        n_links[query] += copies[matches].sum()
        n_links[matches] += copies[query]
        merged_roots = np.unique(roots[np.append(matches, query)])
        roots[np.isin(roots, merged_roots)] = merged_roots[0]
    return pa.table({"doc_id": ids, "root": roots, "n_links": n_links}).filter(
        n_links > 0
    )


def _find_tile_links(
    tile: pa.Table, similarity: Fraction
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the matches in the low slice for each set in the high slice. `tile` must be sorted by ascending size."""
    sets = [shingles.values.to_numpy() for shingles in tile["shingles"]]
    sizes, slices, cliques = (
        tile[name].to_numpy() for name in ("n_shingles", "slice", "clique")
    )
    earlier_anchors = [
        frozenset(anchors) for anchors in tile["earlier_anchors"].to_pylist()
    ]
    low, high = (tile[name][0].as_py() for name in ("low_slice", "high_slice"))
    indexed = np.flatnonzero(slices == low)
    if not len(indexed):
        return
    index = InvertedIndex([sets[row] for row in indexed])
    indexed_sizes = sizes[indexed]
    numerator, denominator = similarity.as_integer_ratio()

    for query in np.flatnonzero(slices == high):
        min_overlaps = -(
            -numerator * (sizes[query] + indexed_sizes) // (numerator + denominator)
        )
        is_candidate = (min_overlaps <= np.minimum(indexed_sizes, sizes[query])) & (
            (indexed < query) | (low < high)
        )
        is_candidate &= cliques[indexed] != cliques[query]
        if earlier_anchors[query]:
            # Two sets may share several blocks; count their link only in the first.
            is_candidate &= [
                earlier_anchors[query].isdisjoint(earlier_anchors[row])
                for row in indexed.tolist()
            ]
        if len(set_ids := np.flatnonzero(is_candidate)):
            hits, overlaps = index.search(
                sets[query],
                int(min_overlaps[set_ids[0]]),
                range(set_ids[0], set_ids[-1] + 1),
            )
            if len(
                matches := indexed[
                    hits[is_candidate[hits] & (overlaps >= min_overlaps[hits])]
                ]
            ):
                yield query, matches
