"""Approximate maximum inner product search with an inverted multi-index (Babenko and Lempitsky, 2012).

The two halves of every vector are quantised separately, and the pair of centroids identifies its cell. A query
uses a heap to probe cells in order of its summed distance to their two centroids, until it has enough candidates.
These are then reranked by exact inner product. The distance to a centroid is the negated inner product with it.

The number of candidates needed depends on how clustered the vectors are, so it is calibrated against brute force
on the training sample. Cells are packed into shards of bounded size, hot cells are split across shards, and each
task ranks one shard for one block of the queries that probe it. A shard is replicated once per query block, so
shuffle size scales with the number of probes rather than the product of queries and entries.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from heapq import heappop, heappush, heapreplace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tierflow.frames import small_frame
from tierflow.llm.tokens import concat_ranges
from tierflow.operators.ranking import get_top_k_per_key
from tierflow.sources.scratch import StagingTable, materialize_lookup, materialize

# Approximate number of scalar values in the training sample, the only data collected to the driver.
SAMPLE_VALUES = 2_000_000
ENTRIES_PER_SHARD = 8192
QUERIES_PER_BLOCK = 1024

# Queries sampled per block to estimate each shard's load. Affects task sizing only, not results.
_PILOT_QUERIES_PER_BLOCK = 32

# Cells that exceed the mean cell size by this factor are checked for duplicate vectors.
_CELL_SKEW_FACTOR = 16

_ENTRIES_PER_CELL = 16
_MAX_CENTROIDS = 256
_K_MEANS_ITERATIONS = 12
_CALIBRATION_QUERIES = 400

_RESULT_SCHEMA = "query_id long, rank int, vec_id long, score double"


class Codebooks(NamedTuple):
    """Centroids for the first and second halves of the vectors."""

    first: np.ndarray
    second: np.ndarray

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        first, second = np.hsplit(vectors, [self.first.shape[1]])
        return _nearest(first, self.first) * len(self.second) + _nearest(
            second, self.second
        )

    def distances(self, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        first, second = np.split(query, [self.first.shape[1]])
        return -(self.first * first).sum(axis=1), -(self.second * second).sum(axis=1)

    def walk(self, query: np.ndarray) -> Iterator[int]:
        """Yield all cells in ascending order of the query's summed distance to their centroids."""
        (first, first_ids), (second, second_ids) = (
            (np.sort(dists).tolist(), np.argsort(dists, kind="stable").tolist())
            for dists in self.distances(query)
        )
        heap = [(first[0] + second[0], 0, 0)]
        while heap:
            _, i, j = heap[0]
            yield first_ids[i] * len(second) + second_ids[j]
            if j + 1 < len(second):
                heapreplace(heap, (first[i] + second[j + 1], i, j + 1))
            else:
                heappop(heap)
            if j == 0 and i + 1 < len(first):
                heappush(heap, (first[i + 1] + second[0], i + 1, 0))


@dataclass(frozen=True)
class MultiIndex:
    """All valid vectors with their `cell`, materialized in shared storage, plus the small in-memory model."""

    entries: DataFrame
    codebooks: Codebooks
    cell_sizes: np.ndarray
    sample: np.ndarray


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int, recall: float = 0.97
) -> DataFrame:
    """Index and search `vectors`; see `build_index` and `search`. The result is empty if no vector is valid."""
    index = build_index(vectors)
    return (
        search(index, queries, k, recall)
        if index
        else small_frame(vectors.sparkSession, [], _RESULT_SCHEMA)
    )


def build_index(
    vectors: DataFrame, sample_values: int = SAMPLE_VALUES, seed: int = 0
) -> MultiIndex | None:
    """Fit the codebooks to a seeded sample of about `sample_values` scalar values, then index every row.

    `vectors` has `vec_id` and `embedding` columns. Rows are dropped if their id is null or their vector is null,
    all zeros, not of the most common length, or has a null or non-finite component. Duplicate ids keep the
    lexicographically largest vector. Returns None if no valid rows remain.
    """
    staging = StagingTable("vectors")
    valid_df, _ = staging.save(_filter_valid_vectors(vectors))
    dimension_counts = valid_df.groupBy(F.expr("size(vector) AS dimensions")).count()
    most_common = dimension_counts.orderBy(F.desc("count"), "dimensions").first()
    if most_common is None:
        return None
    dimensions, n_rows = most_common
    valid_df = valid_df.where(f"size(vector) = {dimensions}")

    sample_size = max(sample_values // dimensions, 64)
    sample_table = (
        valid_df.where(f"pmod(xxhash64(vec_id, {seed}), {n_rows}) < {sample_size}")
        .toArrow()
        .sort_by("vec_id")
    )
    sample = _to_matrix(sample_table["vector"])
    n_centroids = min(math.ceil(math.sqrt(n_rows / _ENTRIES_PER_CELL)), _MAX_CENTROIDS)
    rng = np.random.default_rng(seed)
    codebooks = Codebooks(
        *(
            _k_means(half, n_centroids, rng)
            for half in np.hsplit(sample, [dimensions // 2])
        )
    )

    assigned = valid_df.mapInArrow(
        partial(_assign_cells, codebooks), valid_df.selectExpr("*", "0L AS cell").schema
    )
    entries, _ = staging.save(assigned)
    cell_sizes = _recount_cell_sizes(
        np.zeros(len(codebooks.first) * len(codebooks.second), np.int64), entries
    )
    return MultiIndex(entries, codebooks, cell_sizes, rng.permutation(sample))


def search(
    index: MultiIndex,
    queries: DataFrame,
    k: int,
    recall: float = 0.97,
    shard_entries: int = ENTRIES_PER_SHARD,
    block_queries: int = QUERIES_PER_BLOCK,
) -> DataFrame:
    """Return `query_id`, `rank` (1-based), `vec_id` and `score` for each query's `k` approximate nearest neighbours.

    `recall` is the approximate fraction of true neighbours found. The score is the exact inner product in double
    precision, with ties broken by lowest id. A query never matches the entry with its own id, and matches all
    others if there are at most `k`. Queries are validated by the same rules as indexed vectors.
    """
    if k < 1 or not 0 < recall <= 1:
        raise ValueError("k must be at least 1 and the recall a share above 0")
    queries, metrics = StagingTable("queries").save(
        _filter_valid_vectors(queries).where(f"size(vector) = {index.sample.shape[1]}"),
        rows="count(*)",
    )
    index = _drop_excess_duplicates(index, k)
    n_entries = index.cell_sizes.sum()
    min_candidates = max(
        math.ceil(_calibrate_probe_fraction(index, k, recall) * n_entries), k + 1
    )
    shard_size = math.ceil(n_entries / math.ceil(n_entries / shard_entries))

    probe_fn = partial(
        _generate_probes, index.codebooks, index.cell_sizes, min_candidates, shard_size
    )
    probe_schema = queries.selectExpr(
        "*", "0L AS shard", "CAST(NULL AS array<int>) AS cells"
    ).schema
    pilot_fraction = min(_PILOT_QUERIES_PER_BLOCK / block_queries, 1.0)
    shard_load = (
        queries.sample(pilot_fraction, seed=0)
        .mapInArrow(probe_fn, probe_schema)
        .groupBy("shard")
        .count()
    )
    blocks = materialize_lookup(
        shard_load.selectExpr(
            "shard", f"ceil(count / {pilot_fraction * block_queries}D) AS blocks"
        ),
        "demand",
    )

    def group_by_block(df: DataFrame, block_expr: str) -> GroupedData:
        with_blocks = df.join(blocks, "shard", "left").fillna({"blocks": 1})
        return with_blocks.selectExpr(
            "* EXCEPT (blocks)", f"{block_expr} AS block"
        ).groupBy("shard", "block")

    probes = queries.repartition(
        metrics["rows"] // block_queries + 1, "vec_id"
    ).mapInArrow(probe_fn, probe_schema)
    candidates = (
        group_by_block(probes, "pmod(xxhash64(vec_id), blocks)")
        .cogroup(
            group_by_block(
                _assign_shards(index, shard_size), "explode(sequence(0L, blocks - 1))"
            )
        )
        .applyInArrow(
            lambda block, shard: _rerank(block, shard, k),
            "query_id long, vec_id long, score double",
        )
    )
    ranked = get_top_k_per_key(
        candidates, ["query_id"], "score DESC, vec_id", k, "rank"
    )
    return ranked.select("query_id", "rank", "vec_id", "score")


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = "forall(embedding, x -> coalesce(abs(x) < double('inf'), false))"
    return (
        vectors.where(
            f"vec_id IS NOT NULL AND {is_finite} AND exists(embedding, x -> x != 0)"
        )
        .groupBy(F.expr("bigint(vec_id) AS vec_id"))
        .agg(F.expr("max(embedding) AS vector"))
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    values = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    ).flatten()
    return values.to_numpy().astype(np.float64).reshape(len(vectors), -1)


def _nearest(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((centroids**2).sum(axis=1) - 2 * points @ centroids.T).argmin(axis=1)


def _k_means(points: np.ndarray, count: int, rng: np.random.Generator) -> np.ndarray:
    """Run k-means on the deduplicated points, so that one frequent vector does not dominate the centroids."""
    points = np.unique(points, axis=0)
    centroids = rng.permutation(points)[:count]
    for _ in range(_K_MEANS_ITERATIONS):
        labels = _nearest(points, centroids)
        for label in np.unique(labels):
            centroids[label] = points[labels == label].mean(axis=0)
    return centroids


def _assign_cells(
    codebooks: Codebooks, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.append_column(
            "cell", pa.array(codebooks.cells(_to_matrix(batch["vector"])))
        )


def _recount_cell_sizes(cell_sizes: np.ndarray, entries: DataFrame) -> np.ndarray:
    """Return a copy of `cell_sizes` with updated counts for the cells present in `entries`."""
    counts = entries.groupBy("cell").count().toArrow()
    sizes = cell_sizes.copy()
    sizes[counts["cell"].to_numpy()] = counts["count"].to_numpy()
    return sizes


def _drop_excess_duplicates(index: MultiIndex, k: int) -> MultiIndex:
    """Drop duplicates in hot cells that no query can return, so that a frequent vector costs no more than others.

    Identical vectors tie and a query excludes only itself, so only their `k` + 1 lowest ids can appear in a result.
    """
    hot_cells = np.flatnonzero(
        index.cell_sizes > max(_CELL_SKEW_FACTOR * index.cell_sizes.mean(), k + 1)
    )
    if not len(hot_cells):
        return index
    is_hot = f"cell IN ({', '.join(map(str, hot_cells))})"
    capped_entries = get_top_k_per_key(
        index.entries.where(is_hot), ["vector"], "vec_id", k + 1, "copy"
    ).drop("copy")
    capped_entries = materialize(capped_entries, "lowest-copies")
    return replace(
        index,
        entries=index.entries.where(f"NOT {is_hot}").union(capped_entries),
        cell_sizes=_recount_cell_sizes(index.cell_sizes, capped_entries),
        sample=index.sample[
            np.sort(np.unique(index.sample, axis=0, return_index=True)[1])
        ],
    )


def _assign_shards(index: MultiIndex, shard_size: int) -> DataFrame:
    """Assign a `shard` to each entry. The broadcast layout has one row per cell, so its size is bounded."""
    sizes = index.cell_sizes
    starts = np.cumsum(index.cell_sizes) - index.cell_sizes
    layout = list(zip(range(len(sizes)), starts.tolist(), sizes.tolist()))
    cells = small_frame(
        index.entries.sparkSession, layout, "cell long, start long, size long"
    )
    return index.entries.join(F.broadcast(cells), "cell").selectExpr(
        "vec_id",
        "vector",
        "cell",
        f"(start + pmod(xxhash64(vec_id), size)) div {shard_size} AS shard",
    )


def _calibrate_probe_fraction(index: MultiIndex, k: int, recall: float) -> float:
    """Estimate from the training sample the fraction of entries that a query must probe to reach `recall`."""
    sample = index.sample
    if recall == 1 or len(sample) <= k + 1:
        return 1.0
    cells = index.codebooks.cells(sample)
    sizes = np.bincount(cells, minlength=len(index.cell_sizes))
    # Scale k by the sampling rate, since the sample contains only that fraction of a query's neighbours.
    sample_k = math.ceil(k * len(sample) / index.cell_sizes.sum())
    probe_depths = []
    for i, query in enumerate(sample[:_CALIBRATION_QUERIES]):
        scores = sample @ query
        scores[i] = -np.inf
        distances = np.add.outer(*index.codebooks.distances(query)).ravel()
        neighbour_cell_distances = distances[
            cells[np.argpartition(scores, -sample_k)[-sample_k:]]
        ]
        probe_depths.append((distances < neighbour_cell_distances[:, None]) @ sizes + 1)
    return float(np.quantile(probe_depths, recall)) / len(sample)


def _generate_probes(
    codebooks: Codebooks,
    cell_sizes: np.ndarray,
    visits: int,
    shard_entries: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield one row per query and probed shard, with the `cells` to probe in that shard."""
    sizes = cell_sizes.tolist()
    ends = np.cumsum(cell_sizes)
    first_shards = (ends - cell_sizes) // shard_entries
    shard_counts = (ends - 1) // shard_entries - first_shards + 1
    for batch in batches:
        for row, query in enumerate(_to_matrix(batch["vector"])):
            probed_cells, n_candidates = [], 0
            for cell in codebooks.walk(query):
                if sizes[cell]:
                    probed_cells.append(cell)
                    n_candidates += sizes[cell]
                    if n_candidates >= visits:
                        break
            cells = np.sort(probed_cells)
            shards = np.repeat(
                first_shards[cells], shard_counts[cells]
            ) + concat_ranges(shard_counts[cells])
            shards, starts = np.unique(shards, return_index=True)
            flat_cells = np.repeat(cells, shard_counts[cells]).astype(np.int32)
            shard_cells = pa.ListArray.from_arrays(
                np.append(starts, len(flat_cells)).astype(np.int32), flat_cells
            )
            yield batch.take([row] * len(shards)).append_column(
                "shard", shards
            ).append_column("cells", shard_cells)


def _rerank(probes: pa.Table, entries: pa.Table, k: int) -> pa.Table:
    """Return each query's top `k` entries from the cells that it probes in this shard."""
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if len(probes) and len(entries):
        entries = entries.sort_by("cell")
        ids = entries["vec_id"].to_numpy()
        for query_id, scores in zip(
            probes["vec_id"].to_numpy(), _compute_scores(probes, entries)
        ):
            rows = np.flatnonzero(~np.isnan(scores) & (ids != query_id))
            if len(rows) > k:
                rows = rows[scores[rows] >= np.partition(scores[rows], -k)[-k]]
            top_k = rows[np.lexsort((ids[rows], -scores[rows]))[:k]]
            results.append((np.full(len(top_k), query_id), ids[top_k], scores[top_k]))
    return pa.table(
        list(map(np.concatenate, zip(*results))), ["query_id", "vec_id", "score"]
    )


def _compute_scores(probes: pa.Table, entries: pa.Table) -> np.ndarray:
    """Return the query-by-entry inner products, with NaN for unprobed cells. `entries` must be sorted by cell."""
    queries = _to_matrix(probes["vector"])
    vectors = _to_matrix(entries["vector"])
    cells = entries["cell"].to_numpy()
    cell_lists = probes["cells"].combine_chunks()
    order = np.argsort(cell_lists.flatten().to_numpy())
    probed_cells, starts = np.unique(
        cell_lists.flatten().to_numpy()[order], return_index=True
    )
    scores = np.full((len(queries), len(vectors)), np.nan)
    for cell, query_rows in zip(
        probed_cells,
        np.split(cell_lists.value_parent_indices().to_numpy()[order], starts[1:]),
    ):
        entry_rows = slice(*cells.searchsorted([cell, cell + 1]))
        # Unlike a matrix product, einsum sums every pair in the same order, so identical vectors tie exactly.
        scores[query_rows, entry_rows] = np.einsum(
            "qd,nd->qn", queries[query_rows], vectors[entry_rows]
        )
    return scores
