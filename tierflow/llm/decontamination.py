"""Detect benchmark contamination in documents with a size-partitioned MinHash containment search.

MinHash estimates Jaccard similarity, which is tiny between a short item and a long document even if the item is
fully contained. Items are therefore partitioned by size, as in LSH Ensemble (Zhu et al., 2016), and for each
partition a document is split into windows no larger than its items. If the document contains c of an item's q
shingles, one of its windows of w shingles shares the item's MinHash value with probability at least c / (q + w - 1),
wherever the shingles occur. This bound determines the number of hash functions for each partition. Items that match
a document on several hashes become candidates and are verified against the exact word shingles.

Documents are never shuffled. Items are indexed in blocks of bounded size, with one corpus scan per block.
"""

import math
import re
import unicodedata
from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierflow.frames import union_by_name
from tierflow.llm.corpus import select_texts
from tierflow.llm.tokens import (
    WORDS,
    Hashes,
    concat_ranges,
    hash_words,
    iter_chunks,
    hash_shingles,
)
from tierflow.sources.scratch import StagingTable, materialize

# Size budget for one block's item texts and index entries, which are shipped to every task.
BLOCK_BYTES = 32 << 20
_INDEX_BYTES_PER_ITEM = 1500

# Minimum number of MinHash matches for an item and a document to become a candidate pair.
_MIN_HASH_MATCHES = 6

_WORD_PATTERN = re.compile(r"[0-9a-z\x80-\U0010FFFF]+")
_NON_ASCII_PUNCTUATION = r"[^\x00-\x7F\pL\pN\pM]"


def find_leaked_items(
    docs_df: DataFrame,
    items: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    miss_rate: float = 1e-6,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return `doc_id`, `item_id` and `containment` where a document has at least `threshold` of an item's shingles.

    `items` has `item_id` and `text` columns. Matching ignores case, Unicode normalization form, whitespace and
    punctuation. Every returned pair is verified exactly, and the false negative rate is at most `miss_rate`.

    An item with fewer than `width` words must occur in full, and one with no words matches nothing. Null ids are
    preserved. Items are deduplicated, but duplicate documents yield duplicate pairs. Empty input gives no pairs.
    """
    if width < 1 or not 0 < threshold <= 1 or not 0 < miss_rate < 1:
        raise ValueError(
            "the width must be at least 1, and the threshold and the miss rate must be shares above 0"
        )
    distinct_items_df, metrics = StagingTable("items").save(
        items.selectExpr(
            "bigint(item_id) AS item_id", "string(text) AS text"
        ).distinct(),
        bytes=f"sum(octet_length(text) + {_INDEX_BYTES_PER_ITEM})",
    )
    n_blocks = (metrics["bytes"] or 0) // block_bytes + 1

    def search_block(block: int) -> DataFrame:
        block_items = distinct_items_df.where(
            f"pmod(xxhash64(item_id, text), {n_blocks}) = {block}"
        ).toArrow()
        block_items = pa.record_batch(
            {
                "item_id": block_items["item_id"].combine_chunks(),
                "text": _normalise_texts(block_items["text"]),
            }
        )
        search = partial(
            _search_batches,
            block_items,
            list(_build_index_partitions(block_items, width, threshold, miss_rate)),
            threshold,
        )
        return select_texts(docs_df).mapInArrow(
            search, "doc_id long, item_id long, containment double"
        )

    # Materialize the results of all blocks but one, so that only one index is in memory at a time.
    return union_by_name(
        [
            *(
                materialize(search_block(block), "leaks")
                for block in range(1, n_blocks)
            ),
            search_block(0),
        ]
    )


def flag_contamination(docs_df: DataFrame, leaks_df: DataFrame) -> DataFrame:
    """Return each row's `doc_id` with its `contaminated` flag, matching `items` and maximum `containment`."""
    leaks_by_doc_df = leaks_df.groupBy(F.expr("doc_id AS leaked_id")).agg(
        F.expr("sort_array(collect_set(struct(item_id))) AS found"),
        F.expr("max(containment) AS containment"),
    )
    joined_df = select_texts(docs_df).join(
        leaks_by_doc_df, F.expr("doc_id <=> leaked_id"), "left"
    )
    return joined_df.selectExpr(
        "doc_id",
        "found IS NOT NULL AS contaminated",
        "bigint(coalesce(array_size(found), 0)) AS n_items",
        "coalesce(array_join(CAST(found.item_id AS array<string>), ','), '') AS items",
        "coalesce(containment, 0) AS containment",
    )


class _MinHashPartition:
    """MinHash index of items that share a shingle `width` and whose shingle counts are within a factor of two."""

    def __init__(
        self,
        width: int,
        shingle_sets: dict[int, np.ndarray],
        threshold: float,
        miss_rate: float,
    ):
        sizes = np.array([len(shingles) for shingles in shingle_sets.values()])
        self.width, self._window = width, int(sizes.min())
        match_prob = float((threshold * sizes / (sizes + self._window - 1)).min())
        n_hashes = next(
            n
            for n in count(_MIN_HASH_MATCHES)
            if _miss_probability(n, match_prob) <= miss_rate
        )
        self._factors = np.random.default_rng(0).integers(
            0, 2**32, n_hashes, np.uint32
        ) | np.uint32(1)

        values = np.concatenate(list(shingle_sets.values())).astype(np.uint32)
        starts = np.cumsum(sizes) - sizes
        minhashes = np.stack(
            [np.minimum.reduceat(values * factor, starts) for factor in self._factors]
        )
        keys = (np.arange(n_hashes)[:, None] << 32 | minhashes).ravel()
        order = np.argsort(keys)
        self._keys = keys[order]
        self._items = np.tile(np.fromiter(shingle_sets, np.int32), n_hashes)[order]

        # Bloom-style prefilter: one lookup on the low bits of a MinHash value rules out nearly all windows.
        self._maybe = np.zeros(1 << max(16, (8 * len(keys)).bit_length()), bool)
        self._maybe[keys % len(self._maybe)] = True

    def candidates(self, docs: Hashes) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (document index, item indices) for items that match a document's windows on enough hashes."""
        windows_per_doc = -(-docs.sizes // self._window)
        padded_sizes = windows_per_doc * self._window
        indices = np.repeat(docs.offsets[:-1], padded_sizes) + np.minimum(
            concat_ranges(padded_sizes), np.repeat(docs.sizes - 1, padded_sizes)
        )
        windows = (
            docs.values[indices].astype(np.uint32).reshape(-1, self._window).T.copy()
        )
        minhashes = np.stack(
            [(windows * factor).min(axis=0) for factor in self._factors], axis=1
        ).ravel()

        hits = np.flatnonzero(
            self._maybe.take(minhashes & np.uint32(len(self._maybe) - 1))
        )
        window_indices, hash_indices = np.divmod(hits, len(self._factors))
        keys = Hashes(
            hash_indices << 32 | minhashes[hits],
            np.searchsorted(window_indices, np.cumsum([0, *windows_per_doc])),
        )
        keys = keys.where(
            self._keys.take(self._keys.searchsorted(keys.values), mode="clip")
            == keys.values
        )
        for doc_idx in np.flatnonzero(keys.sizes >= _MIN_HASH_MATCHES).tolist():
            doc_keys = np.unique(
                keys.values[keys.offsets[doc_idx] : keys.offsets[doc_idx + 1]]
            )
            starts = self._keys.searchsorted(doc_keys)
            lengths = self._keys.searchsorted(doc_keys, "right") - starts
            item_indices, match_counts = np.unique(
                self._items[np.repeat(starts, lengths) + concat_ranges(lengths)],
                return_counts=True,
            )
            if match_counts.max() >= _MIN_HASH_MATCHES:
                yield doc_idx, item_indices[match_counts >= _MIN_HASH_MATCHES]


def _miss_probability(n_hashes: int, match_prob: float) -> float:
    return sum(
        math.comb(n_hashes, n) * match_prob**n * (1 - match_prob) ** (n_hashes - n)
        for n in range(_MIN_HASH_MATCHES)
    )


def _build_index_partitions(
    items: pa.RecordBatch, width: int, threshold: float, miss_rate: float
) -> Iterator[_MinHashPartition]:
    size_buckets: dict[tuple[int, int], dict[int, np.ndarray]] = {}
    item_indices = count()
    for chunk in iter_chunks([items]):
        words = hash_words(chunk["text"], WORDS)
        for n_words, shingles, item_idx in zip(
            words.sizes.tolist(),
            hash_shingles(words, width).distinct().lists(),
            item_indices,
        ):
            if n_words:
                size_buckets.setdefault(
                    (min(n_words, width), len(shingles).bit_length()), {}
                )[item_idx] = shingles
    for (shingle_width, _), shingle_sets in size_buckets.items():
        yield _MinHashPartition(shingle_width, shingle_sets, threshold, miss_rate)


def _normalise_texts(texts: pa.Array | pa.ChunkedArray) -> pa.Array:
    casefolded = [
        unicodedata.normalize("NFKC", text or "").casefold()
        for text in texts.to_pylist()
    ]
    return pc.replace_substring_regex(
        pa.array(casefolded, pa.large_string()), _NON_ASCII_PUNCTUATION, " "
    )


def _exact_shingles(text: pa.Scalar, width: int) -> Iterator[tuple[str, ...]]:
    words = _WORD_PATTERN.findall(text.as_py())
    return zip(*(words[offset:] for offset in range(width)))


def _search_batches(
    items: pa.RecordBatch,
    partitions: list[_MinHashPartition],
    threshold: float,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        texts = _normalise_texts(chunk["text"])
        words = hash_words(texts, WORDS)
        shingles_by_width = {
            width: hash_shingles(words, width)
            for width in {partition.width for partition in partitions}
        }
        pairs = []
        for partition in partitions:
            for doc_idx, candidates in partition.candidates(
                shingles_by_width[partition.width]
            ):
                shingle_sets = [
                    set(_exact_shingles(items["text"][item_idx], partition.width))
                    for item_idx in candidates.tolist()
                ]
                shared_shingles = (
                    set()
                    .union(*shingle_sets)
                    .intersection(_exact_shingles(texts[doc_idx], partition.width))
                )
                scores = (
                    len(shingles & shared_shingles) / len(shingles)
                    for shingles in shingle_sets
                )
                pairs += [
                    (doc_idx, item_idx, score)
                    for item_idx, score in zip(candidates.tolist(), scores)
                    if score >= threshold
                ]
        if pairs:
            doc_indices, item_indices, scores = map(list, zip(*pairs))
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].take(doc_indices),
                    "item_id": items["item_id"].take(item_indices),
                    "containment": scores,
                }
            )
