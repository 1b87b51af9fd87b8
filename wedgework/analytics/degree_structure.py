"""Degree analytics: distribution, assortativity, rich-club density and hub removal impact."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wedgework.functions.numbers import choose_two, powers_of_two_up_to, total
from wedgework.functions.rows import pooled
from wedgework.operators.edges import adjacency
from wedgework.operators.forward_index import ForwardIndex
from wedgework.operators.graph import Graph
from wedgework.operators.ranking import with_sliced_position
from wedgework.sources.scratch import save


def dense_ids(graph: Graph) -> DataFrame:
    """Return ``(id, dense_id)``, assigning consecutive zero-based ids in ``(degree, id)`` order."""
    ranked = with_sliced_position(graph.vertices, graph.vertex_count, ["degree", "id"])
    return ranked.select("id", F.col("position").alias("dense_id"))


def degree_distribution(graph: Graph) -> DataFrame:
    """Return ``(degree, vertices, share_at_least, mean_neighbor_degree)`` per distinct degree."""
    histogram = (
        adjacency(graph.annotated())
        .groupBy(F.col("src_degree").alias("degree"))
        .agg(
            F.expr("count(*) div src_degree").alias("vertices"),
            F.avg("dst_degree").alias("mean_neighbor_degree"),
        )
    )
    # An unpartitioned window is safe: distinct degrees sum to at most twice the edge count,
    # so there are fewer than 2 * sqrt(edges) rows.
    cumulative_count = F.sum("vertices").over(Window.orderBy(F.desc("degree")))
    cumulative_share = (cumulative_count / max(graph.vertex_count, 1)).alias(
        "share_at_least"
    )
    return histogram.select(
        "degree", "vertices", cumulative_share, "mean_neighbor_degree"
    )


def degree_assortativity(graph: Graph) -> DataFrame:
    """Return one row ``(pairs, assortativity)`` with the Pearson correlation of endpoint degrees.

    Assortativity is null if there are no edges or all degrees are equal.
    """
    # Both endpoints have the same variance, because every edge is included in both directions.
    correlation = F.try_divide(
        F.covar_pop("src_degree", "dst_degree"), F.var_pop("src_degree")
    )
    clamped = F.signum(correlation) * F.least(F.abs(correlation), F.lit(1.0))
    return adjacency(graph.annotated()).agg(
        F.count("*").alias("pairs"),
        F.when(F.min("src_degree") < F.max("src_degree"), clamped).alias(
            "assortativity"
        ),
    )


def rich_club(graph: Graph) -> DataFrame:
    """Return ``(degree_above, vertices, edges, triangles, density)`` for thresholds 1, 2, 4, ...

    An edge or triangle belongs to a rich club exactly when its lowest-degree vertex does. The index
    keys both by that vertex, so a single triangle search covers all degree thresholds.
    """
    index = ForwardIndex.in_degree_order(graph)
    vertex_stats = pooled(
        graph.vertices,
        index.frame.selectExpr("id", "size(neighbors) AS edges"),
        index.fans().selectExpr("a AS id", "size(tops) AS triangles"),
    )
    sums = [total("edges").alias("edges"), total("triangles").alias("triangles")]
    by_degree = (
        vertex_stats.groupBy("id")
        .agg(F.max("degree").alias("degree"), *sums)
        .groupBy("degree")
        .agg(F.count("*").alias("vertices"), *sums)
    )
    return (
        by_degree.withColumn(
            "degree_above", F.explode(powers_of_two_up_to(F.col("degree") - 1))
        )
        .groupBy("degree_above")
        .agg(F.sum("vertices").alias("vertices"), *sums)
        .filter(F.col("vertices") >= 2)
        .withColumn("density", F.col("edges") / choose_two("vertices", "double"))
    )


def hub_removal_impact(
    graph: Graph, steps: Sequence[int] = (0, 1, 10, 100, 1000)
) -> DataFrame:
    """Count the edges and triangles remaining after the highest-degree vertices are removed.

    Returns ``(hubs_removed, edges, triangles)`` for each hub count in ``steps``. Degree ties are
    broken by ascending id. Each edge and triangle is tagged with the earliest removal rank among
    its vertices, so a single triangle search covers all steps.
    """
    sort_cols = [F.desc("degree"), "id"]
    hubs = graph.vertices.orderBy(*sort_cols).limit(max(steps))
    hub_ranks = save(
        hubs.select("id", F.row_number().over(Window.orderBy(*sort_cols)))
    ).frame

    def count_by_removal_rank(df: DataFrame, count_col: str) -> DataFrame:
        vertex_cols = df.columns
        for vertex_col in vertex_cols:
            df = df.join(
                F.broadcast(hub_ranks.toDF(vertex_col, f"{vertex_col}_place")),
                vertex_col,
                "left",
            )
        sentinel_rank = F.lit(max(steps) + 1)
        removal_rank = F.least(
            sentinel_rank, *(f"{vertex_col}_place" for vertex_col in vertex_cols)
        )
        return df.groupBy(removal_rank.alias("place")).agg(
            F.count("*").alias(count_col)
        )

    counts_by_rank = pooled(
        count_by_removal_rank(graph.edges.select("src", "dst"), "edges"),
        count_by_removal_rank(ForwardIndex.of(graph).triangles(), "triangles"),
    )
    remaining_counts = [
        F.struct(
            F.lit(step).cast("long").alias("hubs_removed"),
            total(F.when(F.col("place") > step, F.col("edges"))).alias("edges"),
            total(F.when(F.col("place") > step, F.col("triangles"))).alias("triangles"),
        )
        for step in steps
    ]
    return counts_by_rank.agg(F.array(*remaining_counts).alias("rows")).select(
        F.inline("rows")
    )
