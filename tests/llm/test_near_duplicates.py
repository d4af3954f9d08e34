import random
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import assert_rows, assert_same_rows, run_sql
from tierflow.llm import near_duplicates, queries
from tierflow.llm.near_duplicates import jaccard_components
from tierflow.llm.occurrence_search import InvertedIndex
from tierflow.operators.skew import HOT_KEY_ROWS_SETTING
from tierflow.plans.statements import load_statement


def brute_force_components(
    texts: list[str], width: int, threshold: Fraction
) -> list[tuple]:
    tokenized = [text.split() for text in texts]
    shingle_sets = [
        {
            tuple(tokens[start : start + width])
            for start in range(max(len(tokens) - width + 1, 1))
        }
        for tokens in tokenized
    ]
    adjacency = [
        [j for j, b in enumerate(shingle_sets) if len(a & b) >= threshold * len(a | b)]
        for a in shingle_sets
    ]
    roots = list(range(len(shingle_sets)))
    while roots != (
        new_roots := [min(roots[j] for j in neighbours) for neighbours in adjacency]
    ):
        roots = new_roots
    return [
        (i, len(shingle_sets[i]), roots[i], len(adjacency[i]) - 1, 1)
        for i in range(len(shingle_sets))
    ]


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.sets(st.integers(0, 12), min_size=1), min_size=2, max_size=12),
    st.integers(1, 8),
    st.integers(0, 3),
)
def test_divide_skip_returns_exactly_the_sets_meeting_min_overlap(
    sets, min_overlap, start
):
    query, *indexed = sets
    index = InvertedIndex([np.array(sorted(members)) for members in indexed])
    matched_ids, overlaps = index.search(
        np.array(sorted(query)), min_overlap, range(start, len(indexed))
    )
    expected = [
        (i, len(query & members))
        for i, members in enumerate(indexed)
        if i >= start and len(query & members) >= min_overlap
    ]
    assert list(zip(matched_ids, overlaps)) == expected


@pytest.mark.parametrize("width, threshold", [(3, "0.9"), (5, "0.8"), (1, "0.5")])
def test_components_and_link_counts_match_brute_force_across_tiles(
    corpus, words, width, threshold
):
    rng, passage, texts = random.Random(1), words(60), []
    for size in (8, 30, 120):
        variants = [words(size)]
        for _ in range(45):
            variant = list(rng.choice(variants))
            position = rng.randrange(len(variant))
            variant[position : position + rng.randint(0, 1)] = words(
                rng.randint(0, 1) if len(variant) > 1 else 1
            )
            variants.append(variant)
        texts += variants
    texts += [passage + words(rng.randint(0, 30)) for _ in range(40)] + [
        words(50) for _ in range(20)
    ]
    texts = [" ".join(text) for text in rng.sample(texts, len(texts))]
    actual = jaccard_components(
        corpus(list(enumerate(texts))), width, float(threshold), sets_per_slice=7
    )
    assert_rows(actual, brute_force_components(texts, width, Fraction(threshold)))


def test_dense_cluster_with_outliers_and_hot_shingles_matches_brute_force(
    corpus, words, setting
):
    setting(HOT_KEY_ROWS_SETTING, 0)
    rng = random.Random(2)
    template = words(7)
    texts = []
    for _ in range(150):
        shared_words = rng.sample(template, rng.choice([7, 7, 7, 6, 5]))
        texts += [
            " ".join(shared_words + words(rng.choice([0, 1, 1, 2, 5])))
        ] * rng.choice([1, 1, 3])
    actual = jaccard_components(
        corpus(list(enumerate(texts))), 1, 0.6, sets_per_slice=10
    )
    assert_rows(actual, brute_force_components(texts, 1, Fraction("0.6")))


def test_near_identical_documents_skip_pairwise_search(spark, words, monkeypatch):
    monkeypatch.setattr(near_duplicates, "_search_tile", lambda *_: 1 / 0)
    docs = spark.range(3000).selectExpr(
        "id AS doc_id", f"concat('{' '.join(words(60))} no', id) AS text"
    )
    assert_rows(
        jaccard_components(docs).select("component_id", "n_links").distinct(),
        [(0, 2999)],
    )


def test_handles_edge_case_rows_and_similarity_at_threshold(corpus, words):
    short_doc, long_doc = words(12), words(150_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "Two words"),
        (5, "two\tWORDS"),
        (6, "É"),
        (7, "é"),
    ]
    rows += [
        (8, " ".join(short_doc)),
        (9, " ".join(short_doc[:-1])),
        (10, " ".join(short_doc[2:])),
    ]
    rows += [
        (11, " ".join(long_doc)),
        (12, " ".join(long_doc[50:])),
        (12, " ".join(long_doc[50:])),
        (12, "x"),
        (None, "two words"),
    ]
    expected = [
        (1, 0, 1, 0, 1),
        (2, 0, 2, 0, 1),
        (3, 0, 3, 0, 1),
        (4, 1, 4, 2, 1),
        (5, 1, 4, 2, 1),
        (None, 1, 4, 2, 1),
    ]
    expected += [
        (6, 1, 6, 0, 1),
        (7, 1, 7, 0, 1),
        (8, 10, 8, 1, 1),
        (9, 9, 8, 1, 1),
        (10, 8, 10, 0, 1),
    ]
    expected += [(11, 149_998, 11, 1, 1), (12, 149_948, 11, 1, 3)]
    assert_rows(jaccard_components(corpus(rows), 3, 0.9), expected)


def test_empty_input_returns_no_components(corpus):
    assert_rows(jaccard_components(corpus([])), [])


def test_sample_corpus_matches_reference_sql(spark, medium_archive):
    expected = run_sql(
        load_statement("llm/near_duplicate_groups", "tierflow"), medium_archive
    )
    assert_same_rows(queries.near_duplicate_groups(spark, medium_archive), expected)
