"""Contact suggestions using link prediction with the resource-allocation index."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wedgework.operators.edges import symmetrize
from wedgework.operators.graph import Graph
from wedgework.operators.neighbors import common_neighbors
from wedgework.operators.ranking import running_sum
from wedgework.operators.skew import KeySizes, JoinSide, balanced_join, tiled_self_join
from wedgework.sources.scratch import save

# A common neighbor of degree d adds WEIGHT_SCALE // d to a score. Integer weights keep sums exact.
WEIGHT_SCALE = 1_000_000

# Fraction of min_score that bounds the total weight of the neighbors pruned from each vertex.
_ASIDE = 1 / 8


def contact_suggestions(
    graph: Graph, *, min_score: int = 200_000, per_vertex: int = 5
) -> DataFrame:
    """Return each vertex's top non-neighbors as ``(id, place, candidate, score, common_neighbors)``.

    The score is the resource-allocation index over all common neighbors, including hubs. Every
    pair that reaches ``min_score`` is ranked; ties go to the smaller candidate id.
    """
    if min_score <= 0:
        raise ValueError("min_score must be positive")
    weights = graph.vertices.selectExpr("id", f"{WEIGHT_SCALE} div degree AS weight")
    non_adjacent_pairs = balanced_join(
        JoinSide(_candidate_pairs(graph, weights, min_score)),
        JoinSide.at_most(graph.edges, graph.edge_count),
        ["src", "dst"],
        "anti",
    )
    scores = (
        graph.attach(
            common_neighbors(graph, JoinSide.of(save(non_adjacent_pairs))),
            weights,
            "via",
        )
        .groupBy("src", "dst")
        .agg(F.sum("via_weight").alias("score"), F.count("*").alias("common_neighbors"))
        .filter(F.col("score") >= min_score)
    )
    # Spark applies the window group limit in each task before the shuffle, so hubs shuffle few rows.
    rank = F.row_number().over(
        Window.partitionBy("src").orderBy(F.desc("score"), "dst")
    )
    return (
        symmetrize(scores)
        .withColumn("place", rank)
        .filter(F.col("place") <= per_vertex)
        .select("src", F.col("place").cast("long"), "dst", "score", "common_neighbors")
        .withColumnsRenamed({"src": "id", "dst": "candidate"})
    )


def _candidate_pairs(graph: Graph, weights: DataFrame, min_score: int) -> DataFrame:
    """Return distinct candidate pairs with ``src < dst``, including all that reach ``min_score``.

    Uses prefix filtering (Chaudhuri, Ganti and Kaushik, 2006). Each vertex prunes its lowest-weight
    neighbors while their cumulative weight stays below a small fraction of ``min_score``. All
    vertices use the same order, so a qualifying pair gets the rest of its score from neighbors that
    neither vertex pruned, and few other pairs do. A vertex retains a hub of degree d only if its own
    degree is on the order of d, which is rare. This limits the vertices paired through any hub to
    ``O(sqrt(edges))``.
    """
    neighbor_weights = graph.attach(graph.adjacency(), weights, "dst")
    neighbor_weights = neighbor_weights.selectExpr(
        "src AS id", "dst AS via", "dst_weight AS weight"
    )
    cumulative_weights = running_sum(
        neighbor_weights,
        ["id"],
        ["weight", "via"],
        F.col("weight"),
        name="so_far",
        hot=graph.hubs("id"),
    )
    prune_threshold = math.ceil(min_score * _ASIDE)
    prefixes = save(
        cumulative_weights.filter(F.col("so_far") >= prune_threshold).select(
            "via", "id", "weight"
        )
    ).frame
    return (
        tiled_self_join(prefixes, "via", KeySizes.count(prefixes, ["via"]))
        .filter("src_id < dst_id")
        .groupBy("src_id", "dst_id")
        # The weights are equal, but reading both lets Spark reuse one shuffle for both join sides.
        .agg(F.sum(F.least("src_weight", "dst_weight")).alias("found"))
        .filter(F.col("found") > min_score - prune_threshold)
        .selectExpr("src_id AS src", "dst_id AS dst")
    )
