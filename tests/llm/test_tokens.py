import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tierflow.llm.tokens import (
    BY_SPACE,
    WORDS,
    WORDS_AND_MARKS,
    hash_words,
    iter_chunks,
    hash_shingles,
)

PATTERNS = {
    BY_SPACE: rb"[^\x20\x09-\x0D]+",
    WORDS: rb"[0-9a-z\x80-\xff]+",
    WORDS_AND_MARKS: rb"[0-9a-z\x80-\xff]+|[^0-9a-z\x80-\xff\s]+",
}
TEXT_FRAGMENTS = [
    "a",
    "A",
    "b",
    "É",
    "é",
    " ",
    "\n",
    "\x0b",
    "\x00",
    "\xa0",
    ".",
    "_",
    "longword",
]
TEXTS = st.lists(
    st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join),
    max_size=6,
)


@settings(deadline=None, database=None, max_examples=300)
@given(TEXTS, st.sampled_from(list(PATTERNS)), st.integers(1, 4))
def test_hashes_match_iff_shingles_match(texts, char_classes, width):
    hashed = hash_shingles(
        hash_words(pa.array(texts, pa.string()), char_classes), width
    )
    pairs = set()
    for text, hashes, distinct in zip(
        texts, hashed.lists(), hashed.distinct().lists(), strict=True
    ):
        words = re.findall(PATTERNS[char_classes], (text or "").encode().lower())
        shingles = [
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, bool(words)))
        ]
        pairs |= set(zip(shingles, hashes.tolist(), strict=True))
        assert distinct.tolist() == sorted(set(hashes.tolist()))
    assert (
        len(pairs)
        == len({shingle for shingle, _ in pairs})
        == len({hash_value for _, hash_value in pairs})
    )


def test_chunking_preserves_rows_and_limits_chunk_size():
    batch = pa.record_batch({"text": ["x" * 2_000_000, None, *["y" * 100_000] * 30]})
    chunks = list(iter_chunks([batch, batch.slice(0, 0)]))
    assert pa.Table.from_batches(chunks) == pa.Table.from_batches([batch])
    assert max(map(len, chunks)) <= 6
