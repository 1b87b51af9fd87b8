"""Wedge enumeration, with one row per wedge.

A wedge ``(apex, src, dst)`` is a pair of outgoing edges of ``apex``, with ``src < dst``. It is
closed if its endpoints are adjacent. Every triangle has one lowest-ranked vertex, so closed wedges
and triangles correspond one to one. These operators work with any orientation; when open wedges
are not needed, :class:`~wedgework.operators.forward_index.ForwardIndex` is faster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wedgework.functions.numbers import total
from wedgework.operators.edges import canonicalize, drop_loops
from wedgework.operators.forward_index import ForwardIndex
from wedgework.operators.graph import Graph
from wedgework.operators.skew import KeySizes, JoinSide, balanced_join, tiled_self_join
from wedgework.sources.scratch import save


def wedges(oriented_edges: DataFrame) -> DataFrame:
    """List the wedges of distinct oriented edges: ``k(k-1)/2`` rows per vertex of out-degree k."""
    out_edges = save(
        oriented_edges.select(F.col("src").alias("apex"), F.col("dst").alias("id"))
    ).frame
    pairs = tiled_self_join(out_edges, "apex", KeySizes.count(out_edges, ["apex"]))
    return (
        pairs.select("apex", "src_id", "dst_id")
        .toDF("apex", "src", "dst")
        .filter("src < dst")
    )


def degree_ordered_wedges(graph: Graph) -> DataFrame:
    """List the wedges of ``graph.oriented()``. Its short adjacency lists make a join unnecessary."""
    return canonicalize(
        ForwardIndex.in_degree_order(graph).wedges().toDF("apex", "src", "dst")
    )


def close_wedges(candidates: DataFrame, graph: Graph) -> DataFrame:
    """Keep the wedges whose endpoints are adjacent in the graph.

    Many wedges can share the same endpoints only if both are hubs, so those pairs are salted.
    """
    closed_wedges = balanced_join(
        JoinSide(candidates, hot=[graph.hubs("src"), graph.hubs("dst")]),
        JoinSide.at_most(graph.edges.select("src", "dst"), graph.edge_count),
        ["src", "dst"],
        "semi",
    )
    return closed_wedges.select("apex", "src", "dst")


def closed_wedges_per_edge(closed_wedges: DataFrame, graph: Graph) -> DataFrame:
    """Return ``(src, dst, closed_wedges)`` for every edge except self-loops, including zeros.

    A triangle is counted only on the edge opposite its apex, so the counts add up to the total.
    """
    contributions = closed_wedges.select("src", "dst", F.lit(1).alias("credit"))
    zero_counts = drop_loops(graph.edges).select("src", "dst", F.lit(0).alias("credit"))
    return (
        contributions.union(zero_counts)
        .groupBy("src", "dst")
        .agg(F.sum("credit").alias("closed_wedges"))
    )


def total_triangles(per_edge_counts: DataFrame) -> DataFrame:
    """Return one row ``(triangles)`` with the sum of the per-edge counts, or 0 for empty input."""
    return per_edge_counts.agg(total("closed_wedges").alias("triangles"))
