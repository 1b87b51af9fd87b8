"""Vertex degrees and degree-annotated edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wedgework.operators.edges import adjacency
from wedgework.operators.graph import Graph
from wedgework.operators.skew import KeySizes


def degrees(adjacency_df: DataFrame) -> DataFrame:
    """Compute ``(id, degree)`` from distinct rows that contain each edge in both directions."""
    return adjacency_df.groupBy(F.col("src").alias("id")).agg(
        F.count("*").alias("degree")
    )


def with_degree(
    edges: DataFrame, vertex_degrees: DataFrame, endpoint: str
) -> DataFrame:
    """Add ``<endpoint>_degree`` from an ``(id, degree)`` table, also used to detect hot keys."""
    sizes = KeySizes.of_stored(vertex_degrees.select("id", "degree"))
    joined = sizes.lookup(
        edges, sizes.frame.toDF(endpoint, f"{endpoint}_degree"), [endpoint]
    )
    return joined.select(*edges.columns, f"{endpoint}_degree")


def degree_edges(arcs: DataFrame) -> DataFrame:
    """Return ``(src, dst, src_degree, dst_degree)``: two rows per distinct edge, one per self-loop.

    Degrees are joined to one direction only and the result is then mirrored, which halves the
    number of shuffled rows.
    """
    annotated = Graph.from_arcs(arcs, keep_loops=True).annotated()
    return adjacency(annotated.select("src", "dst", "src_degree", "dst_degree"))
