"""Tie strength metrics based on triangle support."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wedgework.functions.numbers import safe_divide, total
from wedgework.functions.rows import pooled, explode_rows
from wedgework.operators.edges import canonicalize, symmetrize
from wedgework.operators.forward_index import ForwardIndex
from wedgework.operators.graph import Graph, explode_endpoints
from wedgework.operators.ranking import with_position
from wedgework.operators.triangles import DEGREES, edge_triangles


def edge_support(graph: Graph) -> DataFrame:
    """Return ``(src, dst, support, overlap)`` for each edge.

    ``support`` is the number of common neighbors, 0 for a local bridge. ``overlap`` divides it by
    the number of other vertices adjacent to either endpoint.
    """
    union_size = F.col("src_degree") + F.col("dst_degree") - 2 - F.col("support")
    overlap = safe_divide("support", union_size).alias("overlap")
    return edge_triangles(graph, with_degrees=True).select(
        "src", "dst", "support", overlap
    )


def structural_holes(graph: Graph) -> DataFrame:
    """Return the brokerage metrics ``(id, degree, effective_size, network_constraint)``.

    A broker's neighbors are not adjacent to each other, so its effective size is close to its
    degree and its constraint is low. See Burt, "Structural Holes" (1992).
    """
    index = ForwardIndex.in_degree_order(graph, DEGREES)
    edge_rows = [
        ("a", "b", "bc.dst_degree"),
        ("a", "c", "ab.dst_degree"),
        ("b", "c", "ab.src_degree"),
    ]
    triangle_edges = index.triangles().select(
        explode_rows(["src", "dst", "via_degree"], edge_rows)
    )
    edge_stats = (
        pooled(triangle_edges, index.edges().select("src", "dst"))
        .groupBy("src", "dst")
        .agg(
            F.count("via_degree").alias("support"),
            total(1 / F.col("via_degree")).alias("indirect"),
        )
    )
    degree = F.count("*")
    return (
        edge_stats.select(explode_endpoints(), "support", "indirect")
        .groupBy("id")
        .agg(
            degree.alias("degree"),
            (degree - F.avg("support")).alias("effective_size"),
            (F.avg((1 + F.col("indirect")) ** 2) / degree).alias("network_constraint"),
        )
    )


def triangle_backbone(graph: Graph) -> DataFrame:
    """Sparsify the graph by triangle support, returning ``(src, dst, support, picked_by)``.

    A vertex of degree d selects its top ``ceil(sqrt(d))`` edges by support, breaking ties by lowest
    neighbor id, so every vertex keeps an edge. ``picked_by`` counts the endpoints that selected the
    edge. See Satuluri, Parthasarathy and Ruan, "Local Graph Sparsification" (2011).
    """
    candidates = symmetrize(edge_triangles(graph, with_degrees=True)).drop("dst_degree")
    ranked = with_position(
        candidates, ["src"], [F.desc("support"), "dst"], hot=graph.hubs("src")
    )
    top_edges = canonicalize(ranked.filter(F.col("position") < F.sqrt("src_degree")))
    return top_edges.groupBy("src", "dst", "support").agg(
        F.count("*").alias("picked_by")
    )
