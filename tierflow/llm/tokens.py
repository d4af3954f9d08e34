"""Vectorised tokenisation of Arrow text batches into 64-bit word and shingle hashes."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Each tokenisation table maps bytes to classes. A token is a run of bytes of the same class; class 0 is skipped.
# Non-ASCII characters are always treated as letters.
BY_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
WORDS = bytes(byte > 127 or bytes([byte]).isalnum() for byte in range(256))
WORDS_AND_MARKS = bytes(
    is_non_space + is_word for is_non_space, is_word in zip(BY_SPACE, WORDS)
)

# Hashing uses roughly 20x the input text size in memory.
_CHUNK_BYTES = 1 << 19

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


class Hashes(NamedTuple):
    """A ragged array of hashes, where the hashes of text `i` are `values[offsets[i] : offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each value belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.sizes)

    def lists(self) -> list[np.ndarray]:
        return [
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        ]

    def where(self, mask: np.ndarray) -> "Hashes":
        indices = np.flatnonzero(mask)
        return Hashes(self.values[indices], np.searchsorted(indices, self.offsets))

    def distinct(self) -> "Hashes":
        """Return each text's distinct hashes in ascending order."""
        sorted_hashes = Hashes(self.values.copy(), self.offsets)
        for values in sorted_hashes.lists():
            values.sort()
        is_first = np.ones(len(sorted_hashes.values) + 1, bool)
        is_first[1:-1] = sorted_hashes.values[1:] != sorted_hashes.values[:-1]
        is_first[self.offsets] = True
        return sorted_hashes.where(is_first[:-1])

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(
            self.offsets.astype(np.int32), self.values.view(np.int64)
        )


def iter_chunks(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks of about `_CHUNK_BYTES` of text. A long text may exceed that size."""
    for batch in batches:
        ends = np.cumsum(
            pc.binary_length(batch[column]).fill_null(0).to_numpy(), dtype=np.int64
        )
        starts = np.flatnonzero(np.diff(ends // _CHUNK_BYTES, prepend=-1))
        for start, end in pairwise([*starts.tolist(), len(batch)]):
            yield batch.slice(start, end - start)


def hash_words(texts: pa.Array, byte_classes: bytes) -> Hashes:
    """Hash the tokens of each text in order, after ASCII lowercasing. Null texts produce no tokens."""
    return hash_words_and_stems(texts, byte_classes, ())[0]


def hash_words_and_stems(
    texts: pa.Array, byte_classes: bytes, stem_sizes: Iterable[int]
) -> list[Hashes]:
    """Return the `hash_words` result, followed by the token prefix hashes for each byte length in `stem_sizes`.

    A token's hashes are independent of each other, even if the token is shorter than the stem sizes.
    """
    encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    buffer = b" ".join([b"", *encoded, b" " * 8]).lower()
    class_ids = np.frombuffer(buffer.translate(byte_classes), np.uint8)
    boundaries = np.flatnonzero(class_ids[1:] != class_ids[:-1]) + 1
    token_indices = np.flatnonzero(class_ids[boundaries])
    starts = boundaries[token_indices]
    lengths = boundaries[token_indices + 1] - boundaries[token_indices]
    offsets = np.searchsorted(
        starts, np.cumsum([1, *(len(text) + 1 for text in encoded)])
    )
    stems = [
        mix64(_hash_ranges(buffer, starts, np.minimum(lengths, size)) + np.uint64(size))
        for size in stem_sizes
    ]
    return [
        Hashes(values, offsets)
        for values in (_hash_ranges(buffer, starts, lengths), *stems)
    ]


def hash_shingles(words: Hashes, width: int) -> Hashes:
    """Hash each text's shingles of `width` words. Shorter texts produce one shingle, and empty texts produce none."""
    num_windows = max(len(words.values) - width + 1, 0)
    values = np.zeros(len(words.values), np.uint64)
    for offset in range(width):
        values[:num_windows] *= _HASH_MULTIPLIER
        values[:num_windows] += words.values[offset : offset + num_windows]

    is_valid = np.ones(len(values), bool)
    for start, end in pairwise(words.offsets.tolist()):
        is_valid[max(end - width, start) + 1 : end] = False
        if 0 < end - start < width:
            powers = _HASH_MULTIPLIER ** np.arange(end - start, dtype=np.uint64)
            values[start] = (words.values[start:end] * powers[::-1]).sum()
    return Hashes(mix64(values), words.offsets).where(is_valid)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function on 64-bit values."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def concat_ranges(sizes: np.ndarray) -> np.ndarray:
    """Concatenate `arange(size)` for each size in `sizes`."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def _hash_ranges(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash byte ranges of `data` in 8-byte blocks. At least 8 bytes of padding must follow the last range."""
    blocks = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    hashes = (
        mix64(blocks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.view(np.uint64) * _HASH_MULTIPLIER
    )

    long_indices = np.flatnonzero(lengths > 8)
    num_extra_blocks = (lengths[long_indices] - 1) // 8
    range_ids = np.repeat(long_indices, num_extra_blocks)
    offsets = 8 * (concat_ranges(num_extra_blocks) + 1)
    extra_blocks = (
        blocks[starts[range_ids] + offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[range_ids] - offsets, 8)]
    )
    np.add.at(
        hashes,
        range_ids,
        mix64(mix64(extra_blocks) + offsets.view(np.uint64) * _HASH_MULTIPLIER),
    )
    return hashes
