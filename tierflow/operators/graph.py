"""Iterative graph algorithms built from joins and aggregations, checkpointed to shared storage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierflow.frames import MAX_BROADCAST_BYTES, estimate_row_bytes
from tierflow.operators.skew import HotKeyPredicate, find_hot_keys, salted_join
from tierflow.sources.scratch import StagingTable, materialize

_PAGE_RANK_CHECKPOINT_INTERVAL = 6


def connected_components(links: DataFrame) -> DataFrame:
    """Return each linked non-root `node` with its `root`, the smallest node in its component.

    `links` has two columns of the same sortable type. In each iteration, a node's smallest neighbour becomes its
    parent, the edge to the parent is redirected to the grandparent, and every other edge is redirected to the
    parents of its endpoints (based on Liu and Tarjan, "Simple Concurrent Connected Components Algorithms", 2019).
    A chain of n nodes takes about log n iterations, and the edge count never grows. Parents are computed by
    aggregation and materialized before the join, so adaptive query execution can split high-degree nodes.
    """
    edge_staging = StagingTable("edges")
    parent_staging = StagingTable("parents")
    while True:
        canonical_edges = (
            links.toDF("a", "b")
            .where("a != b")
            .selectExpr("greatest(a, b) AS node", "least(a, b) AS root")
        )
        edges, _ = edge_staging.save(canonical_edges.distinct())
        parents, metrics = parent_staging.save(
            _find_non_star_nodes(edges), nodes="count(*)"
        )
        if not metrics["nodes"]:
            return edges
        links = (
            edges.join(parents, "node", "left")
            .join(parents.toDF("root", "above"), "root", "left")
            .selectExpr("if(parent < root, parent, node)", "coalesce(above, root)")
        )


def _find_non_star_nodes(edges: DataFrame) -> DataFrame:
    """Return the `parent` of every node that is neither the centre nor a leaf of a star."""
    return (
        edges.selectExpr("stack(2, node, root, root, NULL) AS (node, lower)")
        .groupBy("node")
        .agg(F.expr("min(lower) AS parent"), F.expr("count(*) AS degree"))
        .where("parent IS NOT NULL AND degree > 1")
        .drop("degree")
    )


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 8e-4
) -> DataFrame:
    """Return `node`, `outflow`, `inflow` and the PageRank `score` for edges with `source`, `target` and `weight`.

    The score is the node's stationary probability in a random walk that follows an edge with probability
    `damping` and otherwise, or from a dangling node, teleports to a random node. Scores sum to 1,
    and each is within the relative `tolerance` of its limit.

    Up to a common factor, the scores solve `score = teleport + damping * incoming score` for any constant
    `teleport`. Each iteration therefore needs one join and one aggregation, with no global sum in between. If an
    iteration changes no score by more than `e * teleport`, all are within a factor of `1 + e` of that solution.
    """
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and below 1")
    edges = materialize(edges.selectExpr("source AS node", "target", "weight"), "flows")
    endpoints = edges.selectExpr(
        "stack(2, node, weight, 0L, target, 0L, weight) AS (node, outflow, inflow)"
    )
    node_totals = endpoints.groupBy("node").agg(
        F.expr("sum(outflow) AS outflow"), F.expr("sum(inflow) AS inflow")
    )
    nodes, graph_metrics = StagingTable("nodes").save(node_totals, nodes="count(*)")
    if not graph_metrics["nodes"]:
        return nodes.selectExpr("*", "0D AS score")

    transitions, hot = _build_transitions(edges, nodes, damping)
    score_staging = StagingTable("scores")
    teleport = 1 - damping
    scores = nodes.selectExpr("node", "1D AS score")
    while True:
        for _ in range(_PAGE_RANK_CHECKPOINT_INTERVAL):
            scores = _run_page_rank_iteration(scores, transitions, hot, teleport)
        scores, metrics = score_staging.save(
            scores,
            total="sum(score)",
            earlier="sum(before)",
            change="max(abs(score - before))",
        )
        # Normalizing by the total can double the error.
        if metrics["change"] <= teleport * tolerance / (2 + tolerance):
            return nodes.join(
                scores.selectExpr("node", f"score / {metrics['total']}D AS score"),
                "node",
            )
        # The total converges slowest, so rescale it until the teleport mass offsets the mass lost per iteration.
        teleport_mass = teleport * graph_metrics["nodes"]
        scores = scores.selectExpr(
            "node",
            f"score * {teleport_mass / (metrics['earlier'] + teleport_mass - metrics['total'])}D AS score",
        )


def _build_transitions(
    edges: DataFrame, nodes: DataFrame, damping: float
) -> tuple[DataFrame, HotKeyPredicate]:
    """Return the score `share` each `node` sends to each `target`, and a predicate for nodes with high out-degree."""
    hot = find_hot_keys(edges, ["node"])
    share_expr = f"{damping}D * weight / outflow AS share"
    edge_transitions = salted_join(edges, nodes, ["node"], hot).selectExpr(
        "node", "target", share_expr
    )
    # Zero-weight self-loops keep every node in the output of each iteration.
    self_loops = nodes.selectExpr("node", "node AS target", "0D AS share")
    transitions, metrics = StagingTable("moves").save(
        edge_transitions.union(self_loops),
        bytes=f"sum({estimate_row_bytes(['node', 'target'])})",
    )
    if metrics["bytes"] <= MAX_BROADCAST_BYTES:
        # Spark would rebroadcast the scores in every iteration; a broadcast of the transitions can be reused.
        return F.broadcast(transitions), None
    return transitions, hot


def _run_page_rank_iteration(
    scores: DataFrame, transitions: DataFrame, hot: HotKeyPredicate, teleport: float
) -> DataFrame:
    """Return each node's updated `score`, with its previous score in `before`."""
    return (
        salted_join(transitions, scores, ["node"], hot)
        .groupBy(F.expr("target AS node"))
        .agg(
            F.expr(f"{teleport}D + sum(share * score) AS score"),
            F.expr("max(if(node = target, score, 0)) AS before"),
        )
    )
