"""Exact triangle counts: in total, per vertex and per edge."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wedgework.functions.numbers import total
from wedgework.functions.rows import pooled
from wedgework.operators.edges import canonicalize, merge_directions, orient_by_degree
from wedgework.operators.forward_index import ForwardIndex
from wedgework.operators.graph import Graph

DEGREES = ("src_degree", "dst_degree")

# High-degree vertices sort last even in id order, since a low-id hub would take quadratic time.
_ID_ORDER_DEGREE = 512


def triangle_count(
    arcs: DataFrame, order: Literal["degree", "id"] = "degree"
) -> DataFrame:
    """Count the sets of three distinct, pairwise adjacent vertices, as one row ``(triangles)``.

    Edge direction, duplicates, self-loops and rows with a null endpoint are ignored, and both
    orders give the same count. In degree order, input with ``src_degree`` and ``dst_degree`` skips
    the degree computation. It must then match the output of ``degree_edges``, apart from duplicate
    rows; for edges with unverified degrees, use :func:`count_by_stated_degrees`.
    """
    if order == "id":
        return ForwardIndex.of(
            Graph.from_arcs(arcs), min_degree=_ID_ORDER_DEGREE
        ).count()
    if order != "degree":
        raise ValueError(f"order must be 'degree' or 'id', not {order!r}")
    if {"src_degree", "dst_degree"} <= set(arcs.columns):
        return ForwardIndex.of_oriented(orient_by_degree(arcs)).count()
    return ForwardIndex.of(Graph.from_arcs(arcs)).count()


def count_by_stated_degrees(annotated_edges: DataFrame) -> DataFrame:
    """Orient edges by the supplied degrees and count closed wedges, as one row ``(triangles)``.

    For valid input this is the triangle count. If a vertex has inconsistent degrees, the arcs can
    form cycles or run both ways, and a triangle then counts once for each vertex that has arcs to
    the other two. The supplied degrees only determine orientation: the search uses the actual
    degrees, so a hub with an understated degree cannot make it quadratic.
    """
    edges = merge_directions(orient_by_degree(annotated_edges)).drop("arc_rows")
    index = ForwardIndex.of(
        Graph.from_edges(edges), carry=["src_follows", "dst_follows"]
    )
    apex_conditions = [
        F.col("ab.src_follows") & F.col("ac.src_follows"),
        F.col("ab.dst_follows") & F.col("bc.src_follows"),
        F.col("ac.dst_follows") & F.col("bc.dst_follows"),
    ]
    apex_count = sum(is_apex.cast("int") for is_apex in apex_conditions)
    return index.triangles().agg(total(apex_count).alias("triangles"))


def list_triangles(graph: Graph) -> DataFrame:
    """List triangles as ``(apex, src, dst)``, with ``apex`` first in degree order, ``src < dst``."""
    triangles = ForwardIndex.in_degree_order(graph).triangles()
    return canonicalize(triangles.toDF(*graph.scope, "apex", "src", "dst"))


def vertex_triangles(graph: Graph) -> DataFrame:
    """Return ``(id, degree, triangles)`` per vertex, including zeros and ignoring self-loops."""
    index = ForwardIndex.of(graph)
    return vertex_triangles_from_index(index, index.fans())


def vertex_triangles_from_index(index: ForwardIndex, fans: DataFrame) -> DataFrame:
    """Compute :func:`vertex_triangles` from an existing index and its fans."""

    def explode_contributions(
        df: DataFrame, vertex_cols: list[str], neighbors_col: str, output_col: str
    ) -> DataFrame:
        """Emit each row's neighbor count for each of ``vertex_cols``, and 1 for each neighbor."""
        vertices = F.posexplode(F.concat(F.array(*vertex_cols), neighbors_col)).alias(
            "place", "id"
        )
        contribution = F.when(
            F.col("place") < len(vertex_cols), F.col("tips")
        ).otherwise(1)
        return df.select(F.size(neighbors_col).alias("tips"), vertices).select(
            "id", contribution.alias(output_col)
        )

    degree_contributions = explode_contributions(
        index.frame, ["id"], "neighbors", "degree"
    )
    triangle_contributions = explode_contributions(
        fans, ["a", "b"], "tops", "triangles"
    )
    return (
        pooled(degree_contributions, triangle_contributions)
        .groupBy("id")
        .agg(total("degree").alias("degree"), total("triangles").alias("triangles"))
    )


def edge_triangles(
    graph: Graph, extra_cols: Sequence[str] = (), *, with_degrees: bool = False
) -> DataFrame:
    """Count the triangles on each edge as ``(src, dst, support, *extra_cols)`` with ``src < dst``.

    Edges with zero support are included. ``with_degrees`` adds ``src_degree`` and ``dst_degree``.
    """
    if with_degrees:
        return edge_triangles_from_index(
            ForwardIndex.in_degree_order(graph, [*DEGREES, *extra_cols])
        )
    return edge_triangles_from_index(ForwardIndex.of(graph, extra_cols))


def edge_triangles_from_index(index: ForwardIndex) -> DataFrame:
    """Compute :func:`edge_triangles` from an existing index, keeping its extra edge columns."""
    edges = index.edges()
    extra_aggs = [
        F.max(name).alias(name) for name in edges.columns if name not in ("src", "dst")
    ]
    return canonicalize(
        pooled(_explode_triangle_edges(index), edges)
        .groupBy("src", "dst")
        .agg(total("support").alias("support"), *extra_aggs)
    )


def supported_edges(index: ForwardIndex) -> DataFrame:
    """Return ``(src, dst, support)`` with ``src < dst`` for edges in at least one triangle."""
    return canonicalize(
        _explode_triangle_edges(index)
        .groupBy("src", "dst")
        .agg(total("support").alias("support"))
    )


def _explode_triangle_edges(index: ForwardIndex) -> DataFrame:
    return index.triangles().selectExpr(
        "stack(3, a, b, a, c, b, c) AS (src, dst)", "1 AS support"
    )
