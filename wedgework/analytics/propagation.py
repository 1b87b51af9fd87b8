"""PageRank and label propagation with edges weighted by triangle support."""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wedgework.functions.tasks import runs_in_tasks
from wedgework.operators.blocks import BlockRows, UpdateRule, KeyedSums
from wedgework.operators.edges import symmetrize
from wedgework.operators.forward_index import ForwardIndex
from wedgework.operators.graph import Graph
from wedgework.operators.skew import with_group_totals
from wedgework.operators.triangles import supported_edges, edge_triangles_from_index
from wedgework.operators.weighted_arcs import WeightedArcs
from wedgework.sources.scratch import save


def triangle_pagerank(
    graph: Graph, *, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return PageRank ``(id, score)`` with edges weighted by triangle count. Scores sum to 1.

    Edges and vertices that belong to no triangle are excluded.
    """
    index = ForwardIndex.of(graph)
    symmetric_edges = symmetrize(
        supported_edges(index).withColumnRenamed("support", "weight")
    )
    arcs = WeightedArcs(graph, symmetric_edges, 2 * index.edge_count)
    rule, final_rule = (
        UpdateRule(_sum_contributions, partial(update_fn, damping))
        for update_fn in (_rank_per_unit_weight, _ranks)
    )
    ranks = save(
        arcs.iterate(rule, max(iterations, 0) + 1, "double", ending=final_rule)
    )
    return ranks.frame.select(
        "id", (F.col("value") / max(ranks.rows, 1)).alias("score")
    )


@runs_in_tasks
def _sum_contributions(rows: BlockRows, rates: np.ndarray | None) -> KeyedSums:
    """Sum the incoming rank contributions and the edge weights of each vertex.

    The key is 1 in the initialization step and 0 afterwards.
    """
    total_weights = rows.sums(rows.weights)
    if rates is None:
        initial_sums = KeyedSums.of_sums(
            np.c_[np.zeros(len(total_weights)), total_weights]
        )
        return initial_sums._replace(key=initial_sums.key + 1)
    return KeyedSums.of_sums(
        np.c_[rows.sums(rows.weights * rates[rows.partners[0]]), total_weights]
    )


def _ranks(damping: float, inflows: KeyedSums) -> np.ndarray:
    """Compute unnormalized ranks, equal to the scores multiplied by the vertex count."""
    return np.where(inflows.key == 1, 1.0, 1 - damping + damping * inflows.amount[:, 0])


def _rank_per_unit_weight(damping: float, inflows: KeyedSums) -> np.ndarray:
    """Compute each vertex's outgoing rank contribution per unit of edge weight."""
    return _ranks(damping, inflows) / inflows.amount[:, 1]


def triangle_label_propagation(graph: Graph, *, iterations: int = 10) -> DataFrame:
    """Return ``(id, community, community_size)`` from label propagation weighted by 1 + support."""
    index = ForwardIndex.of(graph)
    symmetric_edges = symmetrize(
        edge_triangles_from_index(index).withColumn("weight", F.col("support") + 1)
    )
    labels = propagate_labels(
        WeightedArcs(graph, symmetric_edges, 2 * index.edge_count), iterations
    )
    labels_with_sizes = with_group_totals(labels, "label", community_size=F.count("*"))
    return labels_with_sizes.select(
        "id", F.col("label").alias("community"), "community_size"
    )


def propagate_labels(arcs: WeightedArcs, iterations: int) -> DataFrame:
    """Run synchronous label propagation and return ``(id, label)`` for each arc endpoint.

    Each vertex starts with its own id as its label. In every iteration it adopts the label with the
    highest total weight among its neighbors. Ties go to the smallest label.
    """
    if iterations < 1:
        return arcs.frame.selectExpr("src AS id", "src AS label").distinct()
    rule = UpdateRule(
        _tally_label_votes,
        lambda top_labels: top_labels.key,
        _select_top_labels,
        picks=True,
    )
    return arcs.named(
        arcs.iterate(rule, iterations, "long").toDF("id", "label"), "label"
    )


def _tally_label_votes(rows: BlockRows, labels: np.ndarray | None) -> KeyedSums:
    owner_indices = np.repeat(np.arange(len(rows.owners)), rows.lengths)
    return KeyedSums(
        owner_indices,
        (rows.ids if labels is None else labels)[rows.partners[0]],
        rows.weights,
    )


def _select_top_labels(votes: KeyedSums) -> KeyedSums:
    starts, lengths = votes.runs()
    best = votes.at(
        votes.amount == np.repeat(np.maximum.reduceat(votes.amount, starts), lengths)
    )
    return best.at(best.runs()[0])
