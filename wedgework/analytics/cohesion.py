"""Dense subgraph detection by iterative peeling: k-cores, k-trusses and densest subgraphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wedgework.functions.rows import pooled
from wedgework.operators.forward_index import ForwardIndex, NumberedEdges
from wedgework.operators.graph import Graph
from wedgework.operators.peeling import groups_at_level, peeling_levels
from wedgework.operators.skew import KeySizes
from wedgework.sources.scratch import eager_shuffle_cleanup, save


def core_numbers(graph: Graph) -> DataFrame:
    """Return ``(id, degree, core_number)`` with the largest k whose k-core contains each vertex.

    The k-core is the largest subgraph in which every vertex has at least k neighbors.
    """
    levels = peeling_levels(graph.edges.select("src", "dst"), graph.degrees)
    return levels.toDF("id", "degree", "core_number")


def truss_numbers(graph: Graph) -> DataFrame:
    """Return ``(src, dst, truss_number)``: the largest k whose :func:`k_truss` contains each edge."""
    edges, triangles, supports = _triangles_as_edges(graph)
    levels = peeling_levels(triangles, supports).selectExpr("id AS edge_no", "level")
    truss_number = (F.coalesce("level", F.lit(0)) + 2).alias("truss_number")
    joined = edges.join(levels.hint("merge"), "edge_no", "left")
    return pooled(joined, graph.loops()).select("src", "dst", truss_number)


def k_truss(graph: Graph, k: int = 4) -> DataFrame:
    """Return ``(src, dst, support)`` for each edge in the k-truss.

    The k-truss is the largest subgraph in which every edge is in at least k - 2 triangles. This is
    cheaper than :func:`truss_numbers`, since it only tests membership for a single k.
    """
    if k < 3:
        raise ValueError("k must be at least 3; the 2-truss is the whole graph")
    edges, triangles, supports = _triangles_as_edges(graph)
    truss_edges = groups_at_level(triangles, supports, k - 2).toDF("edge_no", "support")
    return edges.join(truss_edges.hint("merge"), "edge_no").select(
        "src", "dst", "support"
    )


def triangle_densest_subgraph(graph: Graph, slack: float = 0.1) -> DataFrame:
    """Return ``(id, triangles_inside)`` for a subgraph with near-maximum triangles per vertex.

    Each pass drops all vertices whose triangle count is at most ``3 * (1 + slack)`` times the best
    density so far. This takes O(log n) passes, and the best subgraph found is within that same
    factor of the optimum. See Tsourakakis, "The K-clique Densest Subgraph Problem" (2015).
    """
    if slack <= 0:
        raise ValueError("slack must be positive")
    triangles = save(ForwardIndex.of(graph).triangles())
    best_counts = counts = _count_occurrences(triangles.frame)
    while triangles.rows:
        if (
            counts.total * best_counts.table.rows
            > best_counts.total * counts.table.rows
        ):
            best_counts = counts
        threshold = (1 + slack) * best_counts.total / best_counts.table.rows
        retained_ids = counts.frame.filter(F.col("count") > threshold).select("id")
        filtered = triangles.frame
        for vertex_col in "abc":
            filtered = counts.lookup(
                filtered, retained_ids.toDF(vertex_col), [vertex_col], "semi"
            )
        triangles = triangles.replace(filtered)
        counts = _count_occurrences(triangles.frame)
    return best_counts.frame.toDF("id", "triangles_inside")


def _triangles_as_edges(graph: Graph) -> tuple[DataFrame, DataFrame, KeySizes]:
    """Return the numbered edges, triangles as edge-number triples, and triangle counts per edge."""
    with eager_shuffle_cleanup(graph.spark):
        numbered = NumberedEdges(graph)
        triangles = save(numbered.triangles()).frame
        return numbered.edges(), triangles, _count_occurrences(triangles)


def _explode_member_ids(groups: DataFrame) -> DataFrame:
    return groups.select(F.explode(F.array(*groups.columns)).alias("id"))


def _count_occurrences(groups: DataFrame) -> KeySizes:
    """Count the occurrences of each id across all columns."""
    return KeySizes.count(_explode_member_ids(groups), ["id"])
