"""Estimate degrees, hubs and reach with Spark's built-in sketches.

Sketches are mergeable and bounded in size, so a hub's rows are aggregated map-side and never
shuffled to a single task.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wedgework import settings
from wedgework.functions.rows import row_bytes
from wedgework.operators.edges import drop_null_ends, symmetrize
from wedgework.operators.graph import Graph
from wedgework.operators.skew import JoinSide, balanced_join
from wedgework.sources.scratch import MaterializedTable, save

# Merge task summaries in two levels, so that even a million tasks give a fan-in of at most 1,000.
_MERGE_GROUPS = 1000

# Memory footprint of a typical sketch, in equivalent rows.
_ROWS_PER_SKETCH = 6


def neighbor_sketches(arcs: DataFrame, precision: int = 11) -> DataFrame:
    """Return ``(id, sketch)`` with a HyperLogLog of each vertex's neighbors, built from raw arcs.

    A sketch takes at most about ``2 ** precision`` bytes, and far less for a low-degree vertex. Its
    relative error is about ``1.04 / sqrt(2 ** precision)``.
    """
    neighbors = symmetrize(arcs.select("src", "dst")).withColumnRenamed("src", "id")
    return neighbors.groupBy("id").agg(
        F.hll_sketch_agg("dst", precision).alias("sketch")
    )


def merge_sketches(*sketch_dfs: DataFrame) -> DataFrame:
    """Merge the :func:`neighbor_sketches` of several crawls. Duplicate edges are counted once."""
    all_sketches = reduce(DataFrame.unionByName, sketch_dfs)
    return all_sketches.groupBy("id").agg(F.hll_union_agg("sketch").alias("sketch"))


def estimate_degrees(sketches: DataFrame) -> DataFrame:
    """Return ``(id, degree_estimate)`` from the output of :func:`neighbor_sketches`."""
    return sketches.select(
        "id", F.hll_sketch_estimate("sketch").alias("degree_estimate")
    )


def approx_heavy_hubs(arcs: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return ``(id, occurrences_estimate)`` for the heavy hitters among arc endpoints.

    Reports every id with a relative frequency of at least ``min_share``, and none below half of
    that. Needs a single scan, and each task emits only a fixed-size frequent-items summary.
    """
    top_k = math.ceil(2 / min_share)
    # With n counters the error is under 3.5 / n of all endpoints, which here is 0.22 * min_share.
    num_counters = math.ceil(16 / min_share)
    endpoints = drop_null_ends(arcs).select(
        F.explode(F.array("src", "dst")).alias("id")
    )
    top_k_sql = (
        f"approx_top_k_estimate(approx_top_k_combine(summary, {num_counters}), {top_k})"
    )
    summary = F.expr(f"approx_top_k_accumulate(id, {num_counters}) AS summary")
    return (
        endpoints.groupBy(F.spark_partition_id() % _MERGE_GROUPS)
        .agg(summary, F.count("*").alias("ends"))
        # Without a grouping key, a task with no rows would fail trying to emit an empty summary.
        .groupBy(F.lit("all"))
        .agg(F.expr(top_k_sql).alias("frequent"), F.sum("ends").alias("ends"))
        .select("ends", F.inline("frequent").alias("id", "occurrences_estimate"))
        .filter(F.col("occurrences_estimate") >= F.col("ends") * (0.75 * min_share))
        .drop("ends")
    )


def approx_two_hop_reach(graph: Graph, precision: int = 10) -> DataFrame:
    """Return ``(id, degree, reach_estimate)``, counting each vertex and those within two hops.

    Builds a sketch of each vertex and its neighbors, then propagates it along the edges. See
    Boldi, Rosa and Vigna, "HyperANF" (2011).

    The largest sketches also match the most edges. As many of them as fit the broadcast threshold
    are joined only after the edges have been shuffled by receiving vertex.
    """
    neighbors = graph.adjacency().select("src", "dst")
    one_hop_sketches = save(
        neighbors.union(graph.vertices.select("id", "id"))
        .groupBy("dst")
        .agg(
            F.hll_sketch_agg("src", precision).alias("sketch"),
            F.floor(F.log2(F.count("*"))).alias("band"),
        )
    )
    if JoinSide.of(one_hop_sketches).fits():
        return _aggregate_reach(
            neighbors.join(F.broadcast(one_hop_sketches.frame), "dst")
        )
    should_broadcast = F.col("band").isin(_bands_to_broadcast(one_hop_sketches))
    broadcast_sketches = F.broadcast(
        one_hop_sketches.frame.filter(should_broadcast).selectExpr(
            "dst", "sketch AS popular"
        )
    )
    remaining_sketches = JoinSide(
        one_hop_sketches.frame.filter(~should_broadcast).drop("band"),
        one_hop_sketches.bytes,
    )

    def join_sketches(arcs: DataFrame) -> DataFrame:
        return balanced_join(
            JoinSide(arcs, hot=[graph.hubs("dst")]), remaining_sketches, ["dst"], "left"
        )

    def estimate_reach(arc_sketches: DataFrame) -> DataFrame:
        joined = arc_sketches.join(broadcast_sketches, "dst", "left")
        return _aggregate_reach(
            joined.withColumn("sketch", F.coalesce("sketch", "popular"))
        )

    num_partitions = settings.estimate_num_partitions(
        graph.spark, _ROWS_PER_SKETCH * graph.degrees.total
    )
    if (hubs := graph.hubs("src")) is None:
        return estimate_reach(
            join_sketches(neighbors).repartition(num_partitions, "src")
        )
    # Repartition only non-hub rows, so that a hub's sketches are merged before the shuffle.
    non_hub_arcs = join_sketches(neighbors.join(hubs, "src", "anti")).repartition(
        num_partitions, "src"
    )
    return estimate_reach(non_hub_arcs).union(
        estimate_reach(join_sketches(neighbors.join(hubs, "src", "semi")))
    )


def _aggregate_reach(arc_sketches: DataFrame) -> DataFrame:
    degree = F.count("*")
    reach = F.greatest(F.hll_sketch_estimate(F.hll_union_agg("sketch")), degree + 1)
    return arc_sketches.groupBy(F.col("src").alias("id")).agg(
        degree.alias("degree"), reach.alias("reach_estimate")
    )


def _bands_to_broadcast(sketches: MaterializedTable) -> list[int]:
    """Return the highest degree bands whose combined sketch size fits the broadcast threshold."""
    df, bands = sketches.frame, []
    remaining_bytes = settings.broadcast_bytes(df.sparkSession)
    band_sizes = df.groupBy("band").agg(F.sum(row_bytes(df.schema))).collect()
    for band, size in sorted(band_sizes, reverse=True):
        if (remaining_bytes := remaining_bytes - size) > 0:
            bands.append(band)
    return bands
