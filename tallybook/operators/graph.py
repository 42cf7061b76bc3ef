"""Iterative graph algorithms implemented with joins and aggregations."""

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    struct,
    when,
)

from tallybook.functions.basics import sum_or_zero
from tallybook.operators.joins import null_safe_join
from tallybook.scratch import materialize, materialize_with_metrics, write_table

_STEPS_PER_CHECKPOINT = 5
_BATCHES_PER_CONTRACTION = 400


def page_rank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Return ``(node, score)`` after one or more PageRank iterations over ``(source, target, weight)`` edges.

    Rank that is distributed uniformly, from teleportation or dangling nodes, is held by a virtual node with a
    null ID, whose transitions are the average over all nodes. Each iteration is then a single join and sum,
    with no global total to collect between iterations.
    """
    edges = materialize(edges)
    endpoints = edges.select("source", "weight").union(edges.select("target", lit(0)))
    nodes, node_metrics = materialize_with_metrics(
        endpoints.groupBy("source").agg(F.sum("weight").alias("total")), n=count("*")
    )
    node_count = max(node_metrics["n"], 1)
    virtual_node = lit(None).cast(edges.schema["source"].dataType)

    edge_transitions = null_safe_join(edges, nodes, ["source"]).select(
        "source", "target", (damping * col("weight") / col("total")).alias("share")
    )
    to_virtual = nodes.select(
        "source", virtual_node, when(col("total") > 0, 1 - damping).otherwise(1.0)
    )
    from_nodes = edge_transitions.union(to_virtual)
    from_virtual = from_nodes.groupBy(virtual_node.alias("source"), "target").agg(
        F.sum("share") / node_count
    )
    transitions = write_table(from_nodes.union(from_virtual).hint("rebalance"))

    # All rank starts on the virtual node, so the first iteration is just its outgoing transitions.
    ranks = transitions.filter(col("source").isNull()).selectExpr(
        "target AS source", "share AS held"
    )
    incoming_rank = F.sum(col("held") * col("share")).alias("held")
    for iteration in range(2, iterations + 1):
        ranks = (
            null_safe_join(transitions, ranks, ["source"])
            .groupBy(col("target").alias("source"))
            .agg(incoming_rank)
        )
        if iteration % _STEPS_PER_CHECKPOINT == 0 and iteration < iterations:
            ranks = materialize(ranks)
    ranks, rank_metrics = materialize_with_metrics(
        ranks, pool=sum_or_zero(when(col("source").isNull(), col("held")))
    )
    score = coalesce("held", lit(0.0)) + rank_metrics["pool"] / node_count
    return nodes.join(ranks, "source", "left").select(
        col("source").alias("node"), score.alias("score")
    )


def find_nearest_goal(edges: DataFrame, goals: DataFrame) -> DataFrame:
    """Return ``(node, hops, goal)`` for the shortest paths along ``(source, target)`` edges to a ``node`` in ``goals``.

    Ties are broken by the smallest goal. Both values are null if no goal is reachable. Each iteration extends paths
    by one edge, with zero-cost self-loops preserving those already found, until no new paths appear.
    """
    nodes = edges.select(explode(array("source", "target")).alias("node")).distinct()
    weighted_edges = edges.select(
        "source", col("target").alias("node"), lit(1).alias("cost")
    )
    weighted_edges = write_table(
        weighted_edges.union(nodes.select("node", "node", lit(0))).hint("rebalance")
    )
    paths = goals.select(
        "node", struct(lit(0).alias("hops"), col("node").alias("goal")).alias("route")
    )
    route = struct((col("route.hops") + col("cost")).alias("hops"), "route.goal")
    steps = max_hops = 0
    while max_hops == steps:
        for _ in range(_STEPS_PER_CHECKPOINT):
            paths = (
                null_safe_join(weighted_edges, paths, ["node"])
                .groupBy(col("source").alias("node"))
                .agg(F.min(route).alias("route"))
            )
        paths, metrics = materialize_with_metrics(paths, farthest=F.max("route.hops"))
        steps = steps + _STEPS_PER_CHECKPOINT
        max_hops = metrics["farthest"]
    return (
        weighted_edges.filter(col("cost") == 0)
        .join(paths, "node", "left")
        .select("node", "route.*")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to the minimum ID in its component, given ``(node, root)`` edges between bigint IDs.

    The minimum node itself has no output row. Each iteration contracts the edges within a partition, then applies
    the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014),
    so even a long chain converges in few iterations.
    """
    while True:
        contracted = edges.hint("rebalance", "root").mapInArrow(
            _contract_edges, "node bigint, root bigint"
        )
        edges = write_table(contracted.distinct())
        symmetric_edges = edges.union(edges.select("root", "node"))
        neighbour_stats = symmetric_edges.groupBy("node").agg(
            F.min("root").alias("least"), count("*").alias("edges")
        )
        # Converged: all components are stars once every node with a smaller neighbour has degree 1.
        if neighbour_stats.filter(
            (col("least") < col("node")) & (col("edges") > 1)
        ).isEmpty():
            return edges
        edges = _small_star(_large_star(edges, neighbour_stats))


def _large_star(edges: DataFrame, neighbour_stats: DataFrame) -> DataFrame:
    """Replace each edge's root with the minimum of that root and its neighbours."""
    min_neighbours = neighbour_stats.select(
        col("node").alias("root"), least("node", "least").alias("least")
    )
    return (
        null_safe_join(edges, min_neighbours, ["root"])
        .select("node", col("least").alias("root"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other roots to its minimum root."""
    min_roots = edges.groupBy("node").agg(F.min("root").alias("least"))
    other_roots = null_safe_join(edges, min_roots, ["node"]).filter(
        col("root") != col("least")
    )
    return min_roots.union(other_roots.select("root", "least")).toDF("node", "root")


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run union-find on each bounded chunk of edges and emit one star per local component."""
    for chunk in batched(batches, _BATCHES_PER_CONTRACTION):
        edges = pa.Table.from_batches(chunk)
        ids, endpoints = np.unique(
            [edges["node"].to_numpy(), edges["root"].to_numpy()], return_inverse=True
        )
        endpoints = endpoints.reshape(2, -1)
        parent = np.arange(len(ids))
        while (endpoints[0] != endpoints[1]).any():
            np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
            while (parent != parent[parent]).any():
                parent = parent[parent]
            endpoints = parent[endpoints]
        is_child = parent != np.arange(len(ids))
        yield pa.record_batch({"node": ids[is_child], "root": ids[parent[is_child]]})
