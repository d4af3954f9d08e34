"""Document selection by importance resampling (Xie et al., "Data Selection for Language Models via Importance
Resampling", 2023).

Two bag-of-n-grams models over hashed unigrams and bigrams are fitted: a target model on positive examples and a raw
model on the whole corpus. A document's weight is the ratio of its probabilities under the two. Adding Gumbel noise
to the log weights and taking the top k samples k documents without replacement, in proportion to their weights.

The corpus is scanned twice and no text is shuffled. Only the fixed-size model is collected to the driver.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierflow.llm.corpus import select_texts, with_prefix_sum
from tierflow.llm.tokens import (
    WORDS_AND_MARKS,
    Hashes,
    concat_ranges,
    hash_words_and_stems,
    iter_chunks,
    hash_shingles,
)
from tierflow.sources.scratch import StagingTable

# Unigrams, bigrams and stems each get a third of the hash buckets.
_NUM_BUCKET_BITS = 19
_NUM_BUCKETS = 3 << _NUM_BUCKET_BITS

# Stems are word prefixes of these byte lengths. They let the model generalise across a word's inflections.
_STEM_BYTES = (4, 6, 8)

# Counts are aggregated per bucket range in two stages: within groups of adjacent tasks, then globally.
_NUM_BUCKET_RANGES = 128
_TASKS_PER_SUBTOTAL = 512

# Per-bucket counters: raw and target n-gram counts, and document frequencies in positive and negative examples.
_RAW, _TARGET, _WANTED_DOCS, _UNWANTED_DOCS = _COUNTERS = range(4)

# Added to each bucket in both models, which smooths the target model towards the raw one.
_PSEUDO_COUNT = 20

# A word or stem is penalised if the log odds that its examples are negative at this rate, rather than the base rate,
# exceed `_EVIDENCE`. This gives it a near-zero target probability, which smoothing would otherwise prevent.
# The penalty applies to an unwanted word and to each of its stems, but only once to a word with a hash collision.
_UNWANTED_SHARE = 0.95
_EVIDENCE = 10
_RULED_OUT_LOG_RATIO = -10

# A few words are weak evidence either way, so a document counts as off-target only below this log weight.
_MIN_LOG_WEIGHT = -5


def select_documents(
    docs: DataFrame, examples: DataFrame, k: int | None = None, seed: int = 0
) -> DataFrame:
    """Fit, score and resample in one call; see `fit_log_ratios` and `resample`."""
    return resample(
        compute_importance_ratios(docs, fit_log_ratios(docs, examples, seed=seed)),
        k,
        seed=seed,
    )


def fit_log_ratios(
    docs: DataFrame, examples: DataFrame, max_examples: int = 100_000, seed: int = 0
) -> np.ndarray:
    """Return the log ratio of target to raw model probability for each bucket.

    `examples` has a `doc_id` and a boolean `wanted` label. A seeded sample of at most `max_examples` ids is used,
    while the raw model counts every document. Null ids and null labels are ignored, and an id with conflicting
    labels is treated as negative. With no positive examples, all ratios are 1.
    """
    sample = (
        examples.where("doc_id IS NOT NULL AND wanted IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.expr("every(wanted) AS wanted"))
        .orderBy(F.expr(f"xxhash64(doc_id, {seed})"), "doc_id")
        .limit(max_examples)
    )
    counts = (
        select_texts(docs)
        .join(F.broadcast(sample), "doc_id", "left")
        .mapInArrow(_count_features, "part int, counts binary")
    )
    for keys in (["part", "tasks"], ["part"]):
        with_task_group = counts.selectExpr(
            "*", f"spark_partition_id() div {_TASKS_PER_SUBTOTAL} AS tasks"
        )
        counts = with_task_group.groupBy(*keys).applyInArrow(
            _sum_counts, "part int, counts binary, sums array<long>"
        )
    sum_exprs = {f"counter_{counter}": f"sum(sums[{counter}])" for counter in _COUNTERS}
    counts, totals = StagingTable("counts").save(counts, **sum_exprs)

    log_ratios = np.zeros(
        (_NUM_BUCKET_RANGES, _NUM_BUCKETS // _NUM_BUCKET_RANGES), np.float32
    )
    log_ratio_fn = partial(_log_ratio_batches, [totals[name] for name in sum_exprs])
    for part, packed in counts.mapInArrow(
        log_ratio_fn, "part int, log_ratios binary"
    ).collect():
        log_ratios[part] = np.frombuffer(packed, np.float32)
    return log_ratios.ravel()


def compute_importance_ratios(docs: DataFrame, log_ratios: np.ndarray) -> DataFrame:
    """Return each row's `n_grams` count and target-to-raw `log_ratio`; both are 0 for rows without text."""
    return select_texts(docs).mapInArrow(
        partial(_score_batches, log_ratios),
        "doc_id long, n_grams long, log_ratio double",
    )


def resample(
    ratios: DataFrame, k: int | None = None, tolerance: float = 0.05, seed: int = 0
) -> DataFrame:
    """Add `log_weight` and `selected`, which is true for `k` rows sampled by Gumbel top-k.

    `tolerance` is added to the log ratio per n-gram, because the target model's estimation error would otherwise
    accumulate and penalise long documents. By default `k` is the number of documents that are about as likely
    under the target model as under the raw one, so nearly all of a clean corpus is selected.

    A row without words has a null weight and is never selected. The noise is derived from the id and the seed, so
    results are deterministic and duplicate rows tie. Ties are broken by lowest id.
    """
    uniform = (
        f"(shiftrightunsigned(xxhash64('gumbel', doc_id, {seed}), 12) + 0.5D) / {2**52}"
    )
    weighted = ratios.selectExpr(
        "doc_id",
        "n_grams",
        "log_ratio",
        f"log_ratio + {tolerance}D * nullif(n_grams, 0) AS log_weight",
    )
    perturbed, metrics = StagingTable("weights").save(
        weighted.selectExpr(
            "*", f"coalesce(ln(-ln({uniform})) - log_weight, double('inf')) AS draw"
        ),
        alike=f"count_if(log_weight > {_MIN_LOG_WEIGHT})",
    )
    return with_prefix_sum(perturbed, [], ["draw", "doc_id"], "1", "place").selectExpr(
        "* EXCEPT (draw, place)",
        f"n_grams > 0 AND place < {metrics['alike'] if k is None else k} AS selected",
    )


def _hash_features(texts: pa.Array) -> list[Hashes]:
    """Hash each text's unigrams, bigrams and stems of each length into buckets. A run of punctuation is one word.

    All bigrams of a repeated word share one bucket, so that repetition is detected regardless of the word.
    """
    words, *stems = hash_words_and_stems(
        pc.utf8_lower(texts), WORDS_AND_MARKS, _STEM_BYTES
    )
    bigrams = hash_shingles(words, 2)
    starts = np.repeat(words.offsets[:-1], bigrams.sizes) + concat_ranges(bigrams.sizes)
    is_repeat = words.values[starts] == words.values.take(starts + 1, mode="clip")
    bigrams.values[is_repeat & np.repeat(words.sizes > 1, bigrams.sizes)] = 0
    return [
        _to_feature_buckets(0, hash_shingles(words, 1)),
        _to_feature_buckets(1, bigrams),
        *(_to_feature_buckets(2, stem) for stem in stems),
    ]


def _to_feature_buckets(feature_type: int, ngrams: Hashes) -> Hashes:
    buckets = (ngrams.values >> np.uint64(64 - _NUM_BUCKET_BITS)).view(np.int64)
    return Hashes(buckets + (feature_type << _NUM_BUCKET_BITS), ngrams.offsets)


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((len(_COUNTERS), _NUM_BUCKETS), np.int64)
    for chunk in iter_chunks(batches):
        unigrams, bigrams, *stems = _hash_features(chunk["text"])
        is_positive = chunk["wanted"].fill_null(False).to_numpy(zero_copy_only=False)
        is_negative = ~chunk["wanted"].fill_null(True).to_numpy(zero_copy_only=False)
        for ngrams in (unigrams, bigrams):
            np.add.at(counts[_RAW], ngrams.values, 1)
            np.add.at(
                counts[_TARGET], ngrams.values[np.repeat(is_positive, ngrams.sizes)], 1
            )
        for counter, doc_mask in (
            (_WANTED_DOCS, is_positive),
            (_UNWANTED_DOCS, is_negative),
        ):
            token_mask = np.repeat(doc_mask, unigrams.sizes)
            for features in (unigrams, *stems):
                np.add.at(
                    counts[counter], features.where(token_mask).distinct().values, 1
                )
    for part, values in enumerate(np.hsplit(counts, _NUM_BUCKET_RANGES)):
        if values.any():
            yield pa.record_batch(
                {"part": pa.array([part], pa.int32()), "counts": [values.tobytes()]}
            )


def _sum_counts(
    key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    total = sum(
        np.frombuffer(packed.as_buffer(), np.int64)
        for batch in batches
        for packed in batch["counts"]
    )
    sums = total.reshape(len(_COUNTERS), -1).sum(axis=1)
    yield pa.record_batch(
        {"part": pa.array(key[:1]), "counts": [total.tobytes()], "sums": [sums]}
    )


def _log_ratio_batches(
    totals: list[int], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = (
            np.frombuffer(packed.as_buffer(), np.int64).reshape(len(_COUNTERS), -1)
            for packed in batch["counts"]
        )
        log_ratios = [
            _compute_log_ratios(part_counts, totals).astype(np.float32).tobytes()
            for part_counts in counts
        ]
        yield pa.record_batch({"part": batch["part"], "log_ratios": log_ratios})


def _compute_log_ratios(counts: np.ndarray, totals: list[int]) -> np.ndarray:
    """Compute the log ratios for a range of buckets from their counts and the totals across all buckets."""
    raw, target, positive_docs, negative_docs = counts
    expected = raw * (totals[_TARGET] / totals[_RAW])
    log_ratios = np.log((target + _PSEUDO_COUNT) / (expected + _PSEUDO_COUNT))
    if totals[_WANTED_DOCS] and totals[_UNWANTED_DOCS]:
        base_rate = totals[_UNWANTED_DOCS] / (
            totals[_UNWANTED_DOCS] + totals[_WANTED_DOCS]
        )
        alt_rate = max(_UNWANTED_SHARE, base_rate)
        log_odds = negative_docs * np.log(
            alt_rate / base_rate
        ) + positive_docs * np.log((1 - alt_rate) / (1 - base_rate))
        log_ratios[log_odds > _EVIDENCE] += _RULED_OUT_LOG_RATIO
    return log_ratios


def _score_batches(
    log_ratios: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        unigrams, bigrams, *stems = _hash_features(chunk["text"])
        total = sum(
            np.bincount(ngrams.owners, log_ratios[ngrams.values], len(chunk))
            for ngrams in (unigrams, bigrams, *stems)
        )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_grams": unigrams.sizes + bigrams.sizes,
                "log_ratio": total.astype(np.float64),
            }
        )
