"""Mention graphs, with user handles as vertices and mention counts as edge weights."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wedgework import settings
from wedgework.functions.numbers import safe_divide, total
from wedgework.functions.rows import pooled, explode_rows
from wedgework.operators.edges import canonicalize, drop_loops
from wedgework.operators.forward_index import ForwardIndex
from wedgework.operators.graph import Graph, explode_endpoints
from wedgework.sources.scratch import save

# Multiplier applied to the edge budget after each pass of the heaviest-triangle search.
_EXPANSION_FACTOR = 30


def normalize_handle(handle: Column | str) -> Column:
    """Trim and lowercase a handle, returning null if the result is empty."""
    return F.nullif(F.lower(F.trim(handle)), F.lit(""))


def clean_mentions(mentions: DataFrame) -> DataFrame:
    """Return normalized, deduplicated mentions as ``(src, dst, sent_at)``, without self-mentions."""
    handles = F.struct(normalize_handle("src_handle"), normalize_handle("dst_handle"))
    # The generator blocks pushdown of the filter below, which would normalize every handle twice.
    endpoints = F.inline(F.array(handles)).alias("src", "dst")
    cleaned = mentions.select("mention_id", endpoints, "sent_at")
    return drop_loops(cleaned).distinct().drop("mention_id")


def mention_graph(mentions: DataFrame) -> Graph:
    """Build an undirected graph from raw mentions, with ``weight`` counting both directions.

    Handles are used directly as vertex ids to avoid hash collisions.
    """
    pairs = canonicalize(clean_mentions(mentions))
    return Graph.from_edges(
        pairs.groupBy("src", "dst").agg(F.count("*").alias("weight"))
    )


def heaviest_triangles(graph: Graph, limit: int = 100) -> DataFrame:
    """Return ``(place, id_a, id_b, id_c, min_weight, total_weight)`` for the heaviest triangles.

    Triangles are ranked by minimum edge weight, then total weight, then sorted vertex ids. If the
    edges above a weight threshold form ``limit`` triangles, no lighter edge can be in the result.
    Large graphs are therefore searched with a decreasing threshold until enough are found.
    """
    edge_budget = settings.task_rows(graph.spark)
    while edge_budget < graph.edge_count:
        [weight_threshold] = graph.edges.approxQuantile(
            "weight", [1 - edge_budget / graph.edge_count], 1e-5
        )
        subgraph = Graph.from_edges(
            graph.edges.filter(F.col("weight") >= weight_threshold)
        )
        if (top_triangles := save(_rank_triangles(subgraph, limit))).rows == limit:
            return top_triangles.frame
        edge_budget *= _EXPANSION_FACTOR
    return _rank_triangles(graph, limit)


def _rank_triangles(graph: Graph, limit: int) -> DataFrame:
    sorted_ids = F.sort_array(F.array("a", "b", "c"))
    weights = [F.col(f"{edge}.weight") for edge in ("ab", "ac", "bc")]
    triangles = (
        ForwardIndex.of(graph, ["weight"])
        .triangles()
        .select(
            *(sorted_ids[i].alias(f"id_{name}") for i, name in enumerate("abc")),
            F.least(*weights).alias("min_weight"),
            sum(weights).alias("total_weight"),
        )
    )
    sort_order = [F.desc("min_weight"), F.desc("total_weight"), "id_a", "id_b", "id_c"]
    rank = F.row_number().over(Window.orderBy(*sort_order)).cast("long")
    return triangles.orderBy(*sort_order).limit(limit).select(rank.alias("place"), "*")


def weighted_clustering(graph: Graph) -> DataFrame:
    """Return ``(id, degree, strength, triangles, weighted_clustering)`` for each vertex.

    The coefficient measures the fraction of a vertex's strength on the edges of its triangles. See
    Barrat, Barthelemy, Pastor-Satorras and Vespignani, "The Architecture of Complex Weighted
    Networks" (2004).
    """
    ab, ac, bc = (F.col(f"{edge}.weight") for edge in ("ab", "ac", "bc"))
    corner_weights = (
        ForwardIndex.of(graph, ["weight"])
        .triangles()
        .select(
            explode_rows(
                ["id", "corner_weight"],
                [("a", ab + ac), ("b", ab + bc), ("c", ac + bc)],
            )
        )
    )
    degree = F.count("weight")
    strength = F.sum("weight")
    coefficient = safe_divide(
        total("corner_weight"), strength.cast("double") * (degree - 1)
    )
    return (
        pooled(graph.edges.select(explode_endpoints(), "weight"), corner_weights)
        .groupBy("id")
        .agg(
            degree.alias("degree"),
            strength.alias("strength"),
            F.count("corner_weight").alias("triangles"),
            coefficient.alias("weighted_clustering"),
        )
    )
