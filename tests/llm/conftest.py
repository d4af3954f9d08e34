"""Synthetic text fixtures for the corpus operator tests."""

import random
from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame


@pytest.fixture
def words() -> Callable[[int], list[str]]:
    """Return a function that generates random words from a fixed seed."""
    rng = random.Random(7)
    return lambda count: [
        "".join(rng.choices("abdeiklmnorstu", k=rng.randint(3, 9)))
        for _ in range(count)
    ]


@pytest.fixture
def corpus(frame) -> Callable[[list[tuple]], DataFrame]:
    """Return a factory for (doc_id, text) DataFrames, with extra columns that collide with operator column names."""
    conflicting_cols = "doc row_key size count text_hash n_shingles kind value names wanted selected draw n_words root".split()

    def make_corpus(rows: list[tuple]) -> DataFrame:
        return frame(rows, "doc_id long, text string").selectExpr(
            "*", *(f"'extra' AS {name}" for name in conflicting_cols)
        )

    return make_corpus
