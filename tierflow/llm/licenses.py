"""Detect license notices with an exact set-similarity join between text blocks and templates.

Tokens are word bigrams, so matching is sensitive to word order. They are ranked by corpus frequency, rarest first.
Texts are split into blocks with 50% overlap, so a notice is fully contained in at least one block regardless of
line breaks. The join uses the PPJoin filters (Xiao et al., "Efficient Similarity Joins for Near Duplicate
Detection", 2008), which produce no false negatives.

The corpus is scanned twice, to count tokens and to join. Templates are shipped to the tasks, so it is never shuffled.
"""

import math
from collections.abc import Iterator, Mapping
from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tierflow.llm.corpus import select_texts
from tierflow.llm.license_notices import PHRASES, TEMPLATES
from tierflow.llm.tokens import WORDS, Hashes, hash_words, iter_chunks, hash_shingles

_WORDS_PER_TOKEN = 2

_FINDING_FIELDS = {
    "label": pa.string(),
    "is_phrase": pa.bool_(),
    "first_word": pa.int64(),
    "n_words": pa.int64(),
    "containment": pa.float64(),
}
_SCHEMA = """doc_id long, n_words long,
    findings array<struct<label: string, is_phrase: boolean, first_word: long, n_words: long, containment: double>>"""


class _Finding(NamedTuple):
    label: str
    is_phrase: bool
    first_word: int
    n_words: int
    containment: float


def scan_licenses(
    docs: DataFrame,
    templates: Mapping[str, str] = TEMPLATES,
    phrases: Mapping[str, str] = PHRASES,
    threshold: float = 0.8,
    block_words: int = 96,
) -> DataFrame:
    """Scan documents for license notices and return `doc_id`, `n_words` and `findings` for each row.

    `templates` and `phrases` map text to labels. A finding is emitted for every exact phrase match, and for every
    block of `block_words` words that contains at least a `threshold` fraction of a template's tokens. Each finding
    has a `label`, `is_phrase`, the `first_word` (zero-based) and `n_words` of the matched phrase or block, and a
    `containment` score. Words are runs of letters and digits, with A-Z lowercased.

    Null or empty text has no words and no findings. Rows are processed independently, so null ids and duplicate
    rows are preserved. Empty input returns an empty DataFrame.
    """
    template_words = _hash_wordings(templates)
    phrase_words = _hash_wordings(phrases)
    if not 0 < threshold <= 1 or block_words < 2 or not phrase_words.sizes.all():
        raise ValueError(
            "the threshold must be a share above 0, and blocks and phrases must have words"
        )
    if not all(
        _WORDS_PER_TOKEN <= size <= block_words // 2 for size in template_words.sizes
    ):
        raise ValueError(
            f"a template must have at least {_WORDS_PER_TOKEN} words and fill at most half a block"
        )

    texts = select_texts(docs)
    template_tokens = hash_shingles(template_words, _WORDS_PER_TOKEN).distinct()
    vocabulary = np.unique(template_tokens.values)
    frequencies = np.zeros(len(vocabulary), np.int64)
    partial_counts = texts.mapInArrow(
        partial(_count_tokens, vocabulary), "token long, count long"
    )
    for token_id, frequency in partial_counts.groupBy("token").sum("count").collect():
        frequencies[token_id] = frequency

    index = _TemplateIndex(
        list(templates.values()),
        template_tokens,
        vocabulary,
        frequencies,
        threshold,
        block_words // 2,
    )
    return texts.mapInArrow(
        partial(
            _scan_batches, index, list(zip(phrases.values(), phrase_words.lists()))
        ),
        _SCHEMA,
    )


class _TemplateIndex:
    """Templates stored as sets of token ranks, with an inverted index over their prefixes."""

    def __init__(
        self,
        labels: list[str],
        tokens: Hashes,
        vocabulary: np.ndarray,
        frequencies: np.ndarray,
        threshold: float,
        stride: int,
    ):
        self._labels = labels
        self._vocabulary = vocabulary
        self._stride = stride
        self._ranks = np.argsort(np.argsort(frequencies, kind="stable"))
        self._sets = [
            frozenset(self._ranks[vocabulary.searchsorted(hashes)].tolist())
            for hashes in tokens.lists()
        ]
        self._needed = [
            math.ceil(Fraction(threshold).limit_denominator() * len(ranks))
            for ranks in self._sets
        ]
        self._prefixes: dict[int, list[tuple[int, int]]] = {}
        for template_idx, (ranks, min_overlap) in enumerate(
            zip(self._sets, self._needed)
        ):
            for position, rank in enumerate(
                sorted(ranks)[: len(ranks) - min_overlap + 1]
            ):
                self._prefixes.setdefault(rank, []).append((template_idx, position))

    def findings(self, words: Hashes) -> Iterator[tuple[int, _Finding]]:
        """Yield (document index, finding) for each template match, skipping blocks with no template prefix token."""
        tokens = hash_shingles(words, _WORDS_PER_TOKEN)
        n_words = words.sizes
        positions, token_ids = _lookup_tokens(tokens.values, self._vocabulary)
        ranks = self._ranks[token_ids]
        prefix_positions = positions[np.isin(ranks, list(self._prefixes))]
        doc_indices = tokens.offsets.searchsorted(prefix_positions, "right") - 1
        half_blocks = set(
            zip(
                doc_indices.tolist(),
                (
                    (prefix_positions - tokens.offsets[doc_indices]) // self._stride
                ).tolist(),
            )
        )

        for doc_idx, block_idx in sorted(
            half_blocks | {(doc_idx, i - 1) for doc_idx, i in half_blocks if i}
        ):
            first_word = block_idx * self._stride
            size = min(2 * self._stride, int(n_words[doc_idx]) - first_word)
            start = tokens.offsets[doc_idx] + first_word
            low, high = positions.searchsorted(
                [start, start + size - _WORDS_PER_TOKEN + 1]
            )
            for template_idx, containment in self._matches(
                sorted(set(ranks[low:high].tolist()))
            ):
                yield doc_idx, _Finding(
                    self._labels[template_idx], False, first_word, size, containment
                )

    def _matches(self, block_ranks: list[int]) -> Iterator[tuple[int, float]]:
        """Yield (template index, containment) for each match, given a block's token ranks in ascending order."""
        overlaps: dict[int, float] = {}
        for block_pos, rank in enumerate(block_ranks):
            for template_idx, template_pos in self._prefixes.get(rank, ()):
                min_overlap = self._needed[template_idx]
                long_enough = len(block_ranks) >= min_overlap
                in_prefix = block_pos <= len(block_ranks) - min_overlap
                if long_enough and in_prefix:
                    # Positional filter: only tokens at or after this position can increase the overlap.
                    remaining = min(
                        len(block_ranks) - block_pos,
                        len(self._sets[template_idx]) - template_pos,
                    )
                    prefix_overlap = overlaps.get(template_idx, 0)
                    overlaps[template_idx] = (
                        prefix_overlap + 1
                        if prefix_overlap + remaining >= min_overlap
                        else -math.inf
                    )
        for template_idx in sorted(
            candidate for candidate, overlap in overlaps.items() if overlap > 0
        ):
            overlap = len(self._sets[template_idx].intersection(block_ranks))
            if overlap >= self._needed[template_idx]:
                yield template_idx, overlap / len(self._sets[template_idx])


def _hash_wordings(labels_by_text: Mapping[str, str]) -> Hashes:
    return hash_words(pa.array(list(labels_by_text), pa.string()), WORDS)


def _lookup_tokens(
    tokens: np.ndarray, vocabulary: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and vocabulary indices of the tokens found in the sorted vocabulary."""
    token_ids = vocabulary.searchsorted(tokens)
    positions = np.flatnonzero(token_ids < len(vocabulary))
    positions = positions[vocabulary[token_ids[positions]] == tokens[positions]]
    return positions, token_ids[positions]


def _count_tokens(
    vocabulary: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(len(vocabulary), np.int64)
    for chunk in iter_chunks(batches):
        _, token_ids = _lookup_tokens(
            hash_shingles(hash_words(chunk["text"], WORDS), _WORDS_PER_TOKEN).values,
            vocabulary,
        )
        counts += np.bincount(token_ids, minlength=len(vocabulary))
    yield pa.record_batch(
        {"token": np.flatnonzero(counts), "count": counts[counts > 0]}
    )


def _find_phrase_matches(
    words: Hashes, label: str, phrase: np.ndarray
) -> Iterator[tuple[int, _Finding]]:
    starts = np.flatnonzero(words.values == phrase[0])
    for offset, word in enumerate(phrase):
        starts = starts[words.values.take(starts + offset, mode="clip") == word]
    for start, doc_idx in zip(
        starts.tolist(), (words.offsets.searchsorted(starts, "right") - 1).tolist()
    ):
        if start + len(phrase) <= words.offsets[doc_idx + 1]:
            yield doc_idx, _Finding(
                label, True, start - int(words.offsets[doc_idx]), len(phrase), 1.0
            )


def _scan_batches(
    index: _TemplateIndex,
    phrases: list[tuple[str, np.ndarray]],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        words = hash_words(chunk["text"], WORDS)
        findings: list[list[_Finding]] = [[] for _ in range(len(chunk))]
        for matches in (
            *(_find_phrase_matches(words, *phrase) for phrase in phrases),
            index.findings(words),
        ):
            for doc_idx, finding in matches:
                findings[doc_idx].append(finding)
        findings_array = pa.array(findings, pa.list_(pa.struct(_FINDING_FIELDS)))
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_words": words.sizes,
                "findings": findings_array,
            }
        )
