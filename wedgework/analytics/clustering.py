"""Clustering coefficients and triangle summary statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wedgework.functions.numbers import choose_two, integer_divide, safe_divide, total
from wedgework.functions.rows import pooled
from wedgework.operators.forward_index import ForwardIndex
from wedgework.operators.graph import Graph
from wedgework.operators.triangles import vertex_triangles
from wedgework.sources.scratch import save


def local_clustering(graph: Graph) -> DataFrame:
    """Return ``(id, degree, triangles, clustering)`` for each vertex.

    The local clustering coefficient is the fraction of neighbor pairs that are adjacent.
    """
    clustering = safe_divide("triangles", choose_two("degree", "double"))
    return vertex_triangles(graph).withColumn("clustering", clustering)


def graph_size(graph: Graph) -> DataFrame:
    """Return one row of counts: ``(vertices, edges, triangles)``."""
    index = ForwardIndex.of(graph)
    vertices = index.frame.select(
        F.explode(F.array_append("neighbors", F.col("id"))).alias("id")
    )
    return pooled(vertices.distinct(), index.count()).agg(
        F.count("id").alias("vertices"),
        F.lit(index.edge_count).cast("long").alias("edges"),
        F.sum("triangles").alias("triangles"),
    )


def graph_summary(graph: Graph) -> DataFrame:
    """Return one row ``(vertices, edges, two_paths, triangles, transitivity, average_clustering)``."""
    two_paths = total(choose_two("degree"))
    closed_wedges = total("triangles")
    return local_clustering(graph).agg(
        F.count("*").alias("vertices"),
        integer_divide(total("degree"), 2).alias("edges"),
        two_paths.alias("two_paths"),
        integer_divide(closed_wedges, 3).alias("triangles"),
        safe_divide(closed_wedges, two_paths).alias("transitivity"),
        F.coalesce(F.avg("clustering"), F.lit(0.0)).alias("average_clustering"),
    )


def clustering_by_degree(graph: Graph) -> DataFrame:
    """Aggregate clustering statistics by degree, for degrees of at least 2.

    Returns ``(degree, vertices, triangle_free, triangle_corners, mean_clustering)``.
    """
    return (
        local_clustering(graph)
        .filter(F.col("degree") >= 2)
        .groupBy("degree")
        .agg(
            F.count("*").alias("vertices"),
            F.count_if(F.col("triangles") == 0).alias("triangle_free"),
            F.sum("triangles").alias("triangle_corners"),
            F.avg("clustering").alias("mean_clustering"),
        )
    )


def top_triangle_vertices(
    graph: Graph, attributes: DataFrame, limit: int = 100
) -> DataFrame:
    """Return ``(place, id, ..., triangles, triangle_share)`` for the top vertices by triangle count.

    Ties are broken by ascending id. ``attributes`` is ``(id, ...)`` with one row per id; its columns
    are null for unmatched vertices.
    """
    counts = save(
        vertex_triangles(graph).filter(F.col("triangles") > 0),
        corners=total("triangles"),
    )
    sort_cols = [F.desc("triangles"), "id"]
    top_vertices = counts.frame.orderBy(*sort_cols).limit(limit)
    top_attributes = attributes.join(
        F.broadcast(top_vertices.select("id")), "id", "semi"
    )
    return top_vertices.join(F.broadcast(top_attributes), "id", "left").select(
        F.row_number().over(Window.orderBy(*sort_cols)).cast("long").alias("place"),
        *attributes.columns,
        "triangles",
        safe_divide("triangles", F.lit(counts.metrics["corners"] // 3)).alias(
            "triangle_share"
        ),
    )
