"""Test frequent pairs, connected components, PageRank and clustering against small local reference results."""

import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pytest

from tests.comparing import assert_rows, assert_same_rows
from tierflow.operators import graph
from tierflow.operators.baskets import LONG_BASKET_THRESHOLD, find_frequent_pairs
from tierflow.operators.clustering import cluster_points

PAIR_SCHEMA = "item_a int, item_b int, baskets bigint, support double, confidence double, lift double"


@pytest.mark.parametrize("long_sizes", [[], [LONG_BASKET_THRESHOLD + 1, 70, 70, 100]])
def test_frequent_pair_counts_are_exact(frame, split_hot_keys, long_sizes):
    rng = random.Random(2)
    baskets = [rng.choices([None, *range(12)], k=rng.randrange(6)) for _ in range(80)]
    baskets += [rng.sample(range(150), size) for size in long_sizes]
    baskets += [None, *baskets[78:81]]

    itemsets = [
        items for basket in baskets if (items := sorted(set(basket or []) - {None}))
    ]
    item_counts = Counter(item for items in itemsets for item in items)
    pair_counts = Counter(pair for items in itemsets for pair in combinations(items, 2))
    expected = [
        (
            a,
            b,
            count,
            count / len(itemsets),
            count / item_counts[a],
            count / item_counts[a] * len(itemsets) / item_counts[b],
        )
        for (a, b), count in pair_counts.items()
        if count > 1
    ]
    assert_same_rows(
        find_frequent_pairs(frame([(b,) for b in baskets], "items array<int>")),
        frame(expected, PAIR_SCHEMA),
    )


def test_large_basket_avoids_pair_explosion(spark):
    baskets_df = spark.sql(
        "SELECT sequence(0L, 199999L) UNION ALL SELECT array(5L, 150000L)"
    )
    pairs_df = find_frequent_pairs(
        baskets_df.union(spark.range(200_000).selectExpr("array(id)"))
    )
    assert_rows(pairs_df.select("item_a", "item_b", "baskets"), [(5, 150_000, 2)])


def test_connected_components_of_chain_and_star_graphs(frame, split_hot_keys):
    chain_nodes = random.Random(4).sample(range(100, 160), 60)
    star_edges = [(500, leaf) for leaf in range(300, 400)]
    edges = [
        *pairwise(chain_nodes),
        *star_edges,
        *star_edges[:5],
        (-1, 2**62),
        (9, 9),
        (8, None),
    ]
    expected = [(node, 100) for node in range(101, 160)] + [
        (node, 300) for node in [*range(301, 400), 500]
    ]
    assert_rows(
        graph.connected_components(frame(edges, "a bigint, b bigint")),
        [*expected, (2**62, -1)],
    )


@pytest.mark.parametrize("broadcast_bytes", [0, graph.MAX_BROADCAST_BYTES])
def test_page_rank_converges_to_stationary_distribution(
    frame, monkeypatch, split_hot_keys, broadcast_bytes
):
    monkeypatch.setattr(graph, "MAX_BROADCAST_BYTES", broadcast_bytes)
    edges = [
        (0, 1, 5),
        (0, 2, 1),
        (0, 0, 2),
        (1, 2, 1),
        (2, 0, 3),
        (2, 3, 1),
        (4, 0, 1),
    ]
    weights = np.zeros((5, 5))
    for source, target, weight in edges:
        weights[source, target] = weight
    transition_matrix = np.array(
        [
            0.85 * row / row.sum() + 0.15 / 5 if row.any() else np.full(5, 1 / 5)
            for row in weights
        ]
    )

    ranks_pdf = (
        graph.page_rank(frame(edges, "source int, target int, weight bigint"))
        .orderBy("node")
        .toPandas()
    )
    assert ranks_pdf.score.tolist() == pytest.approx(
        np.linalg.matrix_power(transition_matrix, 500)[0], rel=1e-3
    )
    assert ranks_pdf.score.sum() == pytest.approx(1)
    assert ranks_pdf.outflow.tolist() == weights.sum(axis=1).tolist()
    assert ranks_pdf.inflow.tolist() == weights.sum(axis=0).tolist()


def test_well_separated_blobs_form_distinct_clusters(frame, split_hot_keys):
    rng = random.Random(6)
    blob_points = [
        ("many", 10 * (i % 3) + rng.random(), rng.random()) for i in range(150)
    ]
    points = [*blob_points, ("one", 1.0, 2.0), ("two", 0.0, 0.0), ("two", 5.0, 5.0)]
    clustered_df = cluster_points(
        frame(points, "town string, x double, y double"), "town", 3, 1e-4
    )
    sizes_df = clustered_df.groupBy("town", "cluster_no").count().drop("cluster_no")
    assert_rows(sizes_df, [("many", 50)] * 3 + [("one", 1), ("two", 1), ("two", 1)])
    assert clustered_df.where("hypot(x - centre_x, y - centre_y) > 1").isEmpty()
