"""Balanced graph partitioning that aims to minimize the number of cut triangles."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wedgework.analytics.propagation import propagate_labels
from wedgework.functions.numbers import integer_divide, total, uniform_hash
from wedgework.functions.rows import pooled, explode_rows
from wedgework.functions.tasks import runs_in_tasks
from wedgework.operators.blocks import BlockRows, UpdateRule, KeyedSums
from wedgework.operators.edges import symmetrize
from wedgework.operators.forward_index import ForwardIndex
from wedgework.operators.graph import Graph, explode_endpoints
from wedgework.operators.ranking import with_position, with_sliced_position
from wedgework.operators.skew import KeySizes, with_group_totals
from wedgework.operators.triangles import supported_edges
from wedgework.operators.weighted_arcs import WeightedArcs
from wedgework.sources.scratch import save


def triangle_cut_partition(
    graph: Graph,
    shards: int = 8,
    *,
    grouping_steps: int = 7,
    refinements: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Return ``(id, shard)`` with few cut triangles and shard sizes that differ by at most one.

    A cut triangle has two or three cut edges, so it is enough to keep the total support of cut
    edges low (Benson, Gleich and Leskovec, "Higher-order Organization of Complex Networks", 2016).
    Label propagation first detects communities. Vertices are then sorted by community, densest
    first to colocate those with the hubs, and split into equal ranges. Finally, pairwise vertex
    swaps refine the assignment while preserving shard sizes.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    index = ForwardIndex.of(graph)
    edge_support = save(supported_edges(index))
    symmetric_edges = symmetrize(
        graph.attach(edge_support.frame, graph.vertices, "src", "dst")
    )
    # Normalize by degree so that a hub's community does not absorb the whole graph.
    affinity = F.ceil(F.col("support") * 1e6 / F.sqrt("dst_degree"))
    weights = {"weight": affinity, "second_weight": F.col("support")}
    arcs = WeightedArcs(
        graph, symmetric_edges.withColumns(weights), 2 * edge_support.rows
    )
    endpoint_dfs = index.edges().select(explode_endpoints()), edge_support.frame.select(
        explode_endpoints(), "support"
    )
    community = F.coalesce(F.max("label"), "id").alias("circle")
    shard = integer_divide(F.col("position") * shards, max(graph.vertex_count, 1)).cast(
        "int"
    )
    with arcs.laid_out():
        members = (
            pooled(*endpoint_dfs, propagate_labels(arcs, grouping_steps))
            .groupBy("id")
            .agg(community, total("support").alias("support"))
        )
        members_with_density = with_group_totals(
            members, "circle", density=F.sum("support") / F.count("*")
        )
        sort_order = [F.desc("density"), "circle", "id"]
        ranked = with_sliced_position(
            members_with_density, graph.vertex_count, sort_order
        )
        assignment = save(
            ranked.select("id", shard.alias("shard"), F.expr("support > 0 AS tied"))
        )
        for step in range(refinements):
            assignment = assignment.replace(
                _swap_vertices(arcs, assignment.frame, seed + step)
            )
    return assignment.frame.drop("tied")


def triangles_cut(graph: Graph, assignment: DataFrame) -> DataFrame:
    """Return ``(id, shard, triangles, cut_triangles)`` for any ``(id, shard)`` assignment."""
    vertices = graph.vertices.join(assignment, "id")
    index = ForwardIndex.in_degree_order(graph, ["src_shard", "dst_shard"], vertices)
    is_cut = F.expr("ab.src_shard != ab.dst_shard OR bc.src_shard != bc.dst_shard")
    triangle_vertices = index.triangles().select(
        explode_rows(["id", "is_cut"], [(v, is_cut) for v in "abc"])
    )
    return (
        pooled(triangle_vertices, assignment)
        .groupBy("id")
        .agg(
            F.max("shard").alias("shard"),
            F.count("is_cut").alias("triangles"),
            F.count_if("is_cut").alias("cut_triangles"),
        )
    )


def _swap_vertices(arcs: WeightedArcs, assignment: DataFrame, seed: int) -> DataFrame:
    """Swap equal numbers of the highest-gain vertices between each pair of shards."""
    shard_labels = assignment.filter("tied").selectExpr("id", "shard AS label")
    proposals = arcs.step_from(
        shard_labels,
        UpdateRule(_shard_affinities, _propose_moves, _top_shard_affinities),
        "array<long>",
    )
    proposals = proposals.selectExpr(
        "id", "int(value[0]) AS target", "value[1] AS gain"
    )
    # Skip a random subset in each step so that two neighbors do not swap shards indefinitely.
    candidates = proposals.filter(
        (F.col("gain") > 0) & (uniform_hash(seed, "id") < 0.75)
    )
    candidates = save(
        candidates.join(assignment.selectExpr("id", "shard AS home"), "id")
    ).frame
    move_keys = ["home", "target"]
    move_counts = KeySizes.count(candidates, move_keys)
    ranked = with_position(
        candidates, move_keys, [F.desc("gain"), "id"], hot=move_counts.hot(move_keys)
    )
    reverse_counts = move_counts.frame.toDF("target", "home", "oncoming")
    moves = move_counts.lookup(ranked, reverse_counts, move_keys).filter(
        F.col("position") < F.col("oncoming")
    )
    joined = assignment.join(moves.select("id", "target"), "id", "left")
    return joined.select("id", F.coalesce("target", "shard").alias("shard"), "tied")


@runs_in_tasks
def _shard_affinities(rows: BlockRows, shards: np.ndarray) -> KeyedSums:
    """Return edge support keyed by vertex and neighbor shard, along with its intra-shard portion."""
    owner_indices = np.repeat(np.arange(len(rows.owners)), rows.lengths)
    neighbor_shards = shards[rows.partners[0]]
    supports = rows.second_weights
    is_same_shard = neighbor_shards == shards[rows.owners][owner_indices]
    return KeyedSums(
        owner_indices, neighbor_shards, np.c_[supports, supports * is_same_shard]
    )


def _top_shard_affinities(pulls: KeyedSums) -> KeyedSums:
    """Return each vertex's highest shard affinity and its affinity to its current shard.

    Ties go to the highest shard id.
    """
    starts, lengths = pulls.runs()
    best = pulls.at(np.lexsort((pulls.amount[:, 0], pulls.owner))[starts + lengths - 1])
    current_affinity = np.add.reduceat(pulls.amount[:, 1], starts)
    return best._replace(amount=np.c_[best.amount[:, 0], current_affinity])


def _propose_moves(favourites: KeyedSums) -> np.ndarray:
    """Return each vertex's best target shard and the gain from moving there."""
    return np.c_[favourites.key, favourites.amount[:, 0] - favourites.amount[:, 1]]
