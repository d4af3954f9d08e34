import math

import numpy as np
import pytest

from tests.comparing import assert_rows, assert_same_rows, run_sql
from tierflow.llm import neighbours, queries
from tierflow.llm.neighbours import Codebooks, build_index, nearest_neighbours, search
from tierflow.plans.statements import load_statement

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


@pytest.fixture
def entries_sent(spark, monkeypatch):
    """Return an accumulator that counts the index entries sent to reranking tasks."""
    entry_count = spark.sparkContext.accumulator(0)
    original_rerank = neighbours._rerank

    def count_and_rerank(probes, entries, k):
        entry_count.add(len(entries))
        return original_rerank(probes, entries, k)

    monkeypatch.setattr(neighbours, "_rerank", count_and_rerank)
    return entry_count


def test_walk_visits_all_cells_in_order_of_summed_distance():
    rng = np.random.default_rng(0)
    codebooks = Codebooks(rng.normal(size=(7, 2)), rng.normal(size=(5, 3)))
    query = rng.normal(size=5)
    assert (
        list(codebooks.walk(query))
        == np.argsort(np.add.outer(*codebooks.distances(query)).ravel()).tolist()
    )


def test_recall_and_exact_scores_on_sample_embeddings(spark, large_archive):
    expected = run_sql(
        load_statement("llm/exact_neighbours", "tierflow"), large_archive
    ).to_pandas()
    actual = queries.embedding_neighbours(spark, large_archive).toPandas()
    matched = expected.merge(actual, on=["query_id", "vec_id"])
    assert len(actual) == len(expected) and len(matched) >= 0.93 * len(expected)
    assert matched.score_x.tolist() == pytest.approx(
        matched.score_y.tolist(), abs=1e-12
    )


def test_recall_with_small_sample_many_shards_and_duplicate_vectors(frame):
    rng = np.random.default_rng(1)
    points = (
        rng.normal(size=(12, 9))[rng.integers(12, size=3000)]
        + rng.normal(size=(3000, 9)) / 3
    )
    points *= rng.uniform(0.5, 2, (3000, 1))
    points[::3] = 3 * points[0]
    vectors = frame(list(enumerate(points.tolist())), VECTORS_SCHEMA)
    index = build_index(vectors, sample_values=9000)
    actual = (
        search(index, vectors.where("vec_id < 90"), 5, shard_entries=100)
        .orderBy("query_id", "rank")
        .toPandas()
    )

    scores = np.einsum("qd,nd->qn", points[:90], points)
    np.fill_diagonal(scores, -np.inf)
    expected_ids = np.argsort(-scores, kind="stable")[:, :5]
    actual_ids = actual.vec_id.to_numpy().reshape(90, 5)
    assert index.cell_sizes.sum() == 3000 and len(index.sample) < 1200
    assert actual_ids[0].tolist() == [3, 6, 9, 12, 15]
    assert np.mean([np.isin(*pair) for pair in zip(expected_ids, actual_ids)]) >= 0.9


def test_shards_are_replicated_only_for_queries_that_probe_them(frame, entries_sent):
    rng = np.random.default_rng(2)
    points = (
        rng.normal(size=(60, 32))[rng.integers(60, size=6000)]
        + rng.normal(size=(6000, 32)) / 20
    )
    vectors = frame(
        list(enumerate((points / np.linalg.norm(points, axis=1)[:, None]).tolist())),
        VECTORS_SCHEMA,
    )
    index = build_index(vectors)
    query_vectors = vectors.where("vec_id < 640")
    batched_result = search(
        index, query_vectors, 5, shard_entries=100, block_queries=32
    ).toArrow()
    assert 6000 <= entries_sent.value < 6000 * 10
    assert_same_rows(search(index, query_vectors, 5), batched_result)


def test_heavily_duplicated_vector_avoids_all_pairs_comparison(frame, entries_sent):
    points = np.random.default_rng(3).normal(size=(3000, 6))
    points[1000:] = 9.0
    vectors = frame(list(enumerate(points.tolist())), VECTORS_SCHEMA)
    actual = (
        nearest_neighbours(vectors, vectors, 3, recall=1)
        .toPandas()
        .sort_values(["query_id", "rank"])
    )
    scores = np.einsum("qd,nd->qn", points, points)
    np.fill_diagonal(scores, -np.inf)
    assert (
        actual.vec_id.tolist()
        == np.argsort(-scores, kind="stable")[:, :3].ravel().tolist()
    )
    assert 0 < entries_sent.value <= 4 * 1004


def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(frame):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [None, 1.0],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1.0, 1.0, 1.0],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (3, [2.0, 1.0]),
        (2, [2.0, -1.0]),
        (4, [-1.0, 0.0]),
        (None, [1.0, 1.0]),
    ]
    vectors = frame(
        [*rows, *enumerate(invalid_vectors, 10)], VECTORS_SCHEMA
    ).selectExpr("*", "'extra' AS cell", "'extra' AS vector")
    actual = nearest_neighbours(
        vectors, vectors.where("vec_id = 1 OR vec_id >= 10"), 20
    )
    assert_rows(actual, [(1, 1, 2, 2.0), (1, 2, 3, 2.0), (1, 3, 4, -1.0)])


def test_returns_no_rows_without_candidates_or_queries(frame):
    single_row_df = frame([(1, [1.0])], VECTORS_SCHEMA)
    empty_df = frame([], VECTORS_SCHEMA)
    for vectors, query_vectors in (
        (empty_df, single_row_df),
        (single_row_df, empty_df),
        (single_row_df, single_row_df),
    ):
        assert_rows(nearest_neighbours(vectors, query_vectors, 3), [])
