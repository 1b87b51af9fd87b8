"""Estimate shortest-path distances with breadth-first search (BFS) from sampled vertices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wedgework.functions.numbers import WIDE_INTEGER_TYPE, total, uniform_hash
from wedgework.functions.rows import pooled
from wedgework.operators.components import component_labels
from wedgework.operators.graph import Graph
from wedgework.operators.skew import JoinSide, balanced_join, with_group_totals
from wedgework.sources.scratch import save

# Fixed-point scale for the weights, which keeps their sums independent of row order.
_WEIGHT_STEPS = 1 << 10


def degrees_of_separation(
    graph: Graph, *, sources: int = 3072, far_tail: float = 0.003, seed: int = 0
) -> DataFrame:
    """Return ``(hops, share_within)``, the cumulative distance distribution of connected pairs.

    Runs a multi-source BFS with one pass per hop and one bit per source on each vertex. The
    standard error is at most about ``0.5 / sqrt(sources)``, or zero if every vertex is a source.

    Stops once the fraction of unreached pairs is at most ``far_tail``. Those pairs are counted in
    the last row, so a long outlier path adds no passes. With ``far_tail=0``, runs to convergence
    and returns every hop up to the maximum distance from a source.
    """
    if not 0 <= far_tail < 1:
        raise ValueError("far_tail must be at least 0 and below 1")
    spark = graph.spark
    sampled_sources = _sample_sources(graph, sources, seed)
    bitset_cols = [f"bits{i}" for i in range(len(sampled_sources) // 64 + 1)]
    source_rows = [
        (i, vertex, weight) for i, (vertex, _, weight) in enumerate(sampled_sources)
    ]
    initial_bits = (
        f"if(no div 64 = {i}, shiftleft(1L, no % 64), 0) {name}"
        for i, name in enumerate(bitset_cols)
    )
    state = save(
        spark.createDataFrame(source_rows, "no int, src long, weight long").selectExpr(
            "src", "weight", *initial_bits, "0 AS before", "1 AS found"
        )
    )
    self_pairs = sum(weight for _, _, weight in sampled_sources)
    total_pairs = sum(
        weight * num_reachable for _, num_reachable, weight in sampled_sources
    )
    shares, reached_pairs = [], 0
    while total_pairs - reached_pairs > far_tail * total_pairs:
        frontier = state.frame.filter("found > before").selectExpr(
            "src AS dst", "weight", *bitset_cols
        )
        arcs = JoinSide(graph.adjacency().select("src", "dst"), hot=[graph.hubs("dst")])
        state = state.replace(
            pooled(
                state.frame,
                balanced_join(arcs, JoinSide(frontier, state.bytes), ["dst"]),
            )
            .groupBy("src")
            .agg(
                F.max("weight").alias("weight"),
                total("found").alias("before"),
                *(F.bit_or(name).alias(name) for name in bitset_cols),
            )
            .withColumn(
                "found",
                F.expr(" + ".join(f"bit_count({name})" for name in bitset_cols)),
            ),
            reached=total(F.col("weight").cast(WIDE_INTEGER_TYPE) * F.col("found")),
        )
        reached_pairs = int(state.metrics["reached"]) - self_pairs
        shares.append(reached_pairs / total_pairs)
    rows = [
        (hops, share if hops < len(shares) else 1.0)
        for hops, share in enumerate(shares, 1)
    ]
    return spark.createDataFrame(rows, "hops long, share_within double")


def _sample_sources(
    graph: Graph, sample_size: int, seed: int
) -> list[tuple[int, int, int]]:
    """Sample up to ``sample_size`` vertices as ``(id, num_reachable, weight)`` tuples.

    A vertex is sampled in proportion to the number of other vertices it can reach. See Duffield,
    Lund and Thorup, "Priority Sampling for Estimation of Arbitrary Subset Sums" (2007).
    """
    labels = component_labels(graph.edges.select("src", "dst"))
    reach_counts = with_group_totals(labels, "label", others=F.count("*") - 1)
    priority = (F.col("others") / (1 - uniform_hash(seed, "id"))).alias("priority")
    top_rows = (
        reach_counts.select("id", "others", priority)
        .orderBy(F.desc("priority"), "id")
        .take(sample_size + 1)
    )
    threshold = top_rows[sample_size].priority if len(top_rows) > sample_size else 0
    return [
        (v, n, round(max(1, threshold / n) * _WEIGHT_STEPS))
        for v, n, _ in top_rows[:sample_size]
    ]
