"""Per-key k-means clustering of 2D points."""

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierflow.operators.skew import HotKeyPredicate, find_hot_keys, salted_join
from tierflow.sources.scratch import StagingTable, materialize

_CELLS_PER_DEVIATION = 12
_INIT_ATTEMPTS = 6
_INIT_MAX_ITERATIONS = 50


def cluster_points(points: DataFrame, key: str, k: int, tolerance: float) -> DataFrame:
    """Group the (`x`, `y`) points of each non-null `key` into at most `k` clusters.

    Adds `cluster_no` (1-based), `centre_x` and `centre_y`. Each point is assigned to its nearest centroid, and
    each centroid is within `tolerance` of the mean of its points.

    Centroids are initialized from a coarse grid summary of each key. Lloyd's algorithm then runs on all points as
    a join and an aggregation. Each iteration reduces the sum of squared distances, which guarantees convergence.
    """
    if k < 1 or tolerance <= 0:
        raise ValueError("k and the tolerance must be positive")
    points = materialize(points, "points")
    hot_keys = find_hot_keys(points, [key])
    seed_schema = points.select(key, "x", "y").schema
    seeds = (
        _aggregate_grid_cells(points, key, hot_keys)
        .groupBy(key)
        .applyInPandas(_make_centroid_initializer(key, k), seed_schema)
    )

    staging = StagingTable("centres")
    centroids, _ = staging.save(
        seeds.groupBy(key).agg(
            F.expr(f"{_collect_centroids_expr('x', 'y')} AS centres")
        )
    )
    while True:
        updated_centroids = _update_centroids(
            _assign_clusters(points, centroids, key, hot_keys), key, tolerance
        )
        centroids, metrics = staging.save(
            updated_centroids, unsettled="count_if(NOT settled)"
        )
        if not metrics["unsettled"]:
            return _assign_clusters(points, centroids, key, hot_keys)


def _aggregate_grid_cells(
    points: DataFrame, key: str, hot_keys: HotKeyPredicate
) -> DataFrame:
    """Return the mean `x`, mean `y` and point count (`weight`) of each grid cell.

    Cells widen with distance from the key's mean, so the cell count grows only logarithmically with the
    number of points, and distant outliers do not reduce the resolution near the mean.
    """
    stats = points.groupBy(key).agg(
        F.expr("avg(x) AS mean_x"),
        F.expr("avg(y) AS mean_y"),
        F.expr("sqrt(var_pop(x) + var_pop(y)) + 1e-12 AS deviation"),
    )
    cell_coords = [
        F.expr(
            f"floor({_CELLS_PER_DEVIATION} * asinh(({axis} - mean_{axis}) / deviation))"
        )
        for axis in "xy"
    ]
    return (
        salted_join(points, stats, [key], hot_keys)
        .groupBy(key, *cell_coords)
        .agg(F.expr("avg(x) AS x"), F.expr("avg(y) AS y"), F.expr("count(*) AS weight"))
        .selectExpr(key, "x", "y", "weight")
    )


def _assign_clusters(
    points: DataFrame, centroids: DataFrame, key: str, hot_keys: HotKeyPredicate
) -> DataFrame:
    distances = "transform(centres, (c, i) -> struct(hypot(x - c.x, y - c.y), i + 1 AS number, c.x, c.y))"
    return (
        salted_join(points, centroids, [key], hot_keys)
        .selectExpr(*points.columns, f"array_min({distances}) AS nearest")
        .selectExpr(
            *points.columns,
            "nearest.number AS cluster_no",
            "nearest.x AS centre_x",
            "nearest.y AS centre_y",
        )
    )


def _update_centroids(assignments: DataFrame, key: str, tolerance: float) -> DataFrame:
    """Update each key's centroids to their cluster means, unless all have converged to within `tolerance`."""
    means = assignments.groupBy(key, "centre_x", "centre_y").agg(
        F.expr("avg(x) AS x"), F.expr("avg(y) AS y")
    )
    converged = f"max(hypot(x - centre_x, y - centre_y)) <= {tolerance}"
    centroids = f"if({converged}, {_collect_centroids_expr('centre_x', 'centre_y')}, {_collect_centroids_expr('x', 'y')})"
    return means.groupBy(key).agg(
        F.expr(f"{centroids} AS centres"), F.expr(f"{converged} AS settled")
    )


def _collect_centroids_expr(x: str, y: str) -> str:
    """Build SQL to collect centroids into a sorted array. With one row per centroid, its size is bounded by `k`."""
    return f"sort_array(collect_list(struct({x} AS x, {y} AS y)))"


def _make_centroid_initializer(
    key: str, k: int
) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Return a function that runs weighted k-means++ on one key's grid cells.

    Uses closures so that executors do not need to import this package.
    """

    def squared_distances(coords: np.ndarray, centroids: np.ndarray) -> np.ndarray:
        return ((coords[:, None] - centroids[None]) ** 2).sum(axis=2)

    def run_kmeans(
        coords: np.ndarray, weights: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        centroids, scores = np.empty((0, 2)), weights
        while len(centroids) < k and scores.sum() > 0:
            centroids = np.vstack(
                [centroids, coords[rng.choice(len(coords), p=scores / scores.sum())]]
            )
            scores = weights * squared_distances(coords, centroids).min(axis=1)
        for _ in range(_INIT_MAX_ITERATIONS):
            labels = squared_distances(coords, centroids).argmin(axis=1)
            prev_centroids = centroids
            member_weights = (labels == np.unique(labels)[:, None]) * weights
            centroids = (
                member_weights @ coords / member_weights.sum(axis=1, keepdims=True)
            )
            if np.array_equal(centroids, prev_centroids):
                break
        return centroids

    def initialize_centroids(cells: pd.DataFrame) -> pd.DataFrame:
        cells = cells.sort_values(["x", "y"])
        coords = cells[["x", "y"]].to_numpy()
        weights = cells["weight"].to_numpy(float)
        rng = np.random.default_rng(0)
        candidates = [run_kmeans(coords, weights, rng) for _ in range(_INIT_ATTEMPTS)]
        best = min(
            candidates,
            key=lambda centroids: weights
            @ squared_distances(coords, centroids).min(axis=1),
        )
        return pd.DataFrame({key: cells[key].iloc[0], "x": best[:, 0], "y": best[:, 1]})

    return initialize_centroids
