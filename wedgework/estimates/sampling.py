"""Estimate triangle statistics by random sampling.

Sampling is deterministic: each decision hashes the seed and the relevant ids, so the same input
and seed give the same result regardless of row order, cluster or task retries.

See Seshadhri, Pinar and Kolda, "Wedge Sampling for Computing Clustering Coefficients and Triangle
Counts on Large Graphs" (2014).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wedgework import settings
from wedgework.functions.numbers import (
    choose_two,
    powers_of_two_up_to,
    total,
    uniform_hash,
)
from wedgework.functions.rows import pooled
from wedgework.operators.edges import canonicalize
from wedgework.operators.forward_index import ForwardIndex
from wedgework.operators.graph import Graph
from wedgework.operators.skew import KeySizes, JoinSide, balanced_join, lookup, matching
from wedgework.sources.scratch import MaterializedTable, save

# Initial edge sample size, and the endpoint degree above which edges are oversampled.
_INITIAL_SAMPLE_SIZE = 30_000
_LARGE = 128

# Each vertex samples from a random pool of its neighbors: a base size plus an increment per draw.
_MIN_POOL = 64
_POOL_PER_DRAW = 2


def approx_triangle_count(
    graph: Graph, *, error: float = 0.01, seed: int = 0
) -> DataFrame:
    """Estimate the triangle count by edge sampling, as one row ``(edges, triangles_estimate)``.

    Each triangle is assigned to the edge between its two lowest-ranked vertices. Only sampled edges
    are searched, and adjacency lists are built only for their endpoints. Edges between high-degree
    vertices can have many triangles and are oversampled. The sample grows until the standard error
    is at most ``error * max(triangles_estimate, edges / 5)``.
    """
    graph = graph.without_repeats()
    oriented = graph.roughly_oriented()
    inverse_rate = max(2.0, graph.edge_count / _INITIAL_SAMPLE_SIZE)
    while True:
        weight = F.greatest(
            inverse_rate / F.greatest(F.col("src_degree") / _LARGE, F.lit(1)), F.lit(1)
        )
        # Quantize weights to multiples of 1/16 so that sums are exact and order-independent.
        weighted_edges = oriented.select(
            "src", "dst", (F.floor(16 * weight) / 16).alias("one_in")
        )
        sample = save(
            weighted_edges.filter(
                uniform_hash(seed, "dst", "src") * F.col("one_in") < 1
            )
        )
        weighted_count = F.size("tops") * F.col("one_in")
        estimate, variance, max_weighted_count = (
            _fans_for_edges(sample, oriented, graph.rough_degrees)
            .agg(
                total(weighted_count),
                total(weighted_count * (weighted_count - F.size("tops"))),
                F.max(weighted_count),
            )
            .first()
        )
        # Allow for one unsampled edge with more triangles than any sampled edge.
        variance += ((max_weighted_count or 0) + inverse_rate) ** 2 * (
            1 - 1 / inverse_rate
        )
        max_variance = (error * max(estimate, graph.edge_count / 5)) ** 2
        if variance <= max_variance or inverse_rate < 17 / 16:
            columns = (
                f"{graph.edge_count}L AS edges",
                f"{estimate}D AS triangles_estimate",
            )
            return graph.spark.range(1).selectExpr(*columns)
        inverse_rate = 1 + (inverse_rate - 1) * 0.7 * max_variance / variance


def _fans_for_edges(
    edge_subset: MaterializedTable, oriented: DataFrame, degrees: KeySizes
) -> DataFrame:
    """Compute ``ForwardIndex.fans`` for a subset of oriented edges, indexing only its endpoints."""
    endpoints = JoinSide(
        edge_subset.frame.selectExpr("explode(array(src, dst)) AS src"),
        2 * edge_subset.bytes,
    )
    index = ForwardIndex.of_oriented(
        matching(oriented, endpoints), degrees=degrees, distinct=True
    )
    edges = edge_subset.frame.withColumnsRenamed({"src": "a", "dst": "b"})
    tails = index.with_list_of(edges, "a", edge_subset.bytes).withColumnRenamed(
        "neighbors", "tail"
    )
    return index.fans(JoinSide(tails))


def sample_triangles(graph: Graph, size: int = 1000, *, seed: int = 0) -> DataFrame:
    """Return a uniform sample of distinct triangles as ascending ids ``(id_a, id_b, id_c)``."""
    sorted_ids = F.sort_array(F.array("a", "b", "c"))
    triangles = (
        ForwardIndex.of(graph)
        .triangles()
        .select(*(sorted_ids[i].alias(f"id_{name}") for i, name in enumerate("abc")))
    )
    return triangles.orderBy(
        uniform_hash(seed, *triangles.columns), *triangles.columns
    ).limit(size)


def approx_local_clustering(
    graph: Graph, *, samples: int = 150, seed: int = 0
) -> DataFrame:
    """Return ``(id, degree, clustering_estimate)`` for vertices of degree >= 2, by wedge sampling.

    The work per vertex is bounded regardless of graph density. The standard error is at most about
    ``0.5 / sqrt(samples)``. Results are exact for vertices with at most ``samples`` neighbor pairs:
    the lowest-ranked vertex of each of their triangles also has low degree, so short adjacency
    lists are enough to find them all.
    """

    def is_low_degree(degree_col: str) -> Column:
        return choose_two(degree_col, "double") <= samples

    high_degree_vertices = graph.vertices.filter(~is_low_degree("degree"))
    quotas = save(
        high_degree_vertices.withColumn("draws", F.lit(samples)), draws=total("draws")
    )
    estimates = (
        _sample_neighbor_pairs(graph, quotas, seed)
        .groupBy("id", "degree")
        .agg((F.count("linked") / F.count("*")).alias("clustering_estimate"))
    )
    if quotas.rows == graph.vertex_count:
        return estimates
    low_degree_vertices = graph.vertices.filter(
        is_low_degree("degree") & (F.col("degree") >= 2)
    )
    oriented = graph.oriented()
    low_degree_edges = save(
        oriented.filter(is_low_degree("src_degree")).select("src", "dst")
    )
    triangles = _fans_for_edges(low_degree_edges, oriented, graph.degrees).selectExpr(
        "a", "b", "explode(tops) AS c"
    )
    triangle_vertices = triangles.selectExpr(
        "explode(array(a, b, c)) AS id", "1 AS triangles"
    )
    return estimates.union(
        pooled(low_degree_vertices, triangle_vertices)
        .groupBy("id")
        .agg(
            F.max("degree").alias("degree"),
            total("triangles") / choose_two(F.max("degree")),
        )
        .dropna(subset="degree")
    )


def approx_clustering_by_degree(
    graph: Graph, *, samples: int = 10_000, seed: int = 0
) -> DataFrame:
    """Return ``(band, vertices, neighbor_pairs, closed_share)`` per degree band (2, 4, 8, ...).

    About ``samples`` neighbor pairs are sampled per band, regardless of graph size, so the
    standard error of ``closed_share`` is at most about ``0.5 / sqrt(samples)``.
    """
    band = F.array_max(powers_of_two_up_to(F.col("degree"))).alias("band")
    degree_counts = save(
        graph.vertices.filter("degree >= 2").groupBy("degree").count().select("*", band)
    )
    # Safe to broadcast: there are at most 62 bands, one per power of two.
    band_totals = F.broadcast(
        degree_counts.frame.groupBy("band").agg(
            F.sum("count").alias("vertices"),
            F.sum(F.col("count") * choose_two("degree")).alias("neighbor_pairs"),
        )
    )
    expected_draws = choose_two("degree", "double") / F.col("neighbor_pairs") * samples
    draws_by_degree = degree_counts.frame.join(band_totals, "band").select(
        "degree", "band", expected_draws.alias("share")
    )
    draws = F.floor(F.col("share") + uniform_hash(seed, "id")).alias("draws")
    draws_by_vertex = lookup(
        graph.vertices,
        JoinSide.at_most(draws_by_degree, degree_counts.rows),
        ["degree"],
    )
    quotas = draws_by_vertex.select("id", "degree", draws, "band").filter(
        F.col("draws") > 0
    )
    return (
        _sample_neighbor_pairs(graph, save(quotas, draws=total("draws")), seed)
        .groupBy("band")
        .agg((F.count("linked") / F.count("*")).alias("closed_share"))
        .join(band_totals, "band")
        .select("band", "vertices", "neighbor_pairs", "closed_share")
    )


def _sample_neighbor_pairs(
    graph: Graph, quotas: MaterializedTable, seed: int
) -> DataFrame:
    """Uniformly sample ``draws`` neighbor pairs for each quota row ``(id, degree, draws, ...)``.

    Returns one row per pair with the quota columns and ``linked`` (true if adjacent, else null).
    """
    neighbors = graph.adjacency().select(F.col("src").alias("id"), "dst")
    target_pool_size = _MIN_POOL + _POOL_PER_DRAW * F.col("draws")
    in_pool = uniform_hash(seed, "id", "dst") * F.col("degree") < target_pool_size
    pools = (
        balanced_join(
            JoinSide(neighbors, hot=[graph.hubs("id")]), JoinSide.of(quotas), ["id"]
        )
        .filter(in_pool)
        .repartition(
            settings.estimate_num_partitions(graph.spark, quotas.metrics["draws"]), "id"
        )
        .groupBy(*quotas.frame.columns)
        .agg(F.sort_array(F.collect_list("dst")).alias("pool"))
    )
    draws = pools.select(
        "*", F.explode(F.sequence(F.lit(0), F.col("draws") - 1)).alias("draw")
    )
    pool_size = F.size("pool")
    draw_hash = F.xxhash64(F.lit(seed), "id", "draw")
    src_index = F.pmod(draw_hash, pool_size).cast("int")
    dst_index = (
        src_index + 1 + F.pmod(F.shiftright(draw_hash, 32), pool_size - 1).cast("int")
    ) % pool_size
    endpoints = F.get("pool", src_index).alias("src"), F.get("pool", dst_index).alias(
        "dst"
    )
    pairs = canonicalize(draws.select(*quotas.frame.columns, *endpoints))
    edges = graph.edges.select("src", "dst", F.lit(True).alias("linked"))
    return balanced_join(
        JoinSide(pairs, hot=[graph.hubs("src"), graph.hubs("dst")]),
        JoinSide.at_most(edges, graph.edge_count),
        ["src", "dst"],
        "left",
    )
