"""Connected components by iterative contraction.

In each pass, every task finds the connected components of its own partition. A node that appears
in several partitions links their local components, and those links, between far fewer nodes, are
the input to the next pass. Links are partitioned by the endpoint with the higher random priority,
so even a long chain loses a constant fraction of its nodes per pass: the number of passes grows
with the logarithm of the graph size, not with the diameter.

See Boegeholz, Brand and Todor, "In-database Connected Component Analysis" (2020).
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wedgework import settings
from wedgework.functions.hashing import hash_ids
from wedgework.functions.tasks import runs_in_tasks
from wedgework.operators.skew import JoinSide, lookup
from wedgework.sources.scratch import MaterializedTable, save

_BATCH_ROWS = 65_536

# For partition sizing: a task holds each link plus up to two nodes in memory.
_ROWS_PER_LINK = 3


def component_labels(links: DataFrame) -> DataFrame:
    """Return ``(id, label)`` per node, where ``label`` is a representative node of its component.

    ``links`` is ``(src, dst)`` with 64-bit node ids; self-loops and duplicates are allowed. Extra
    columns are partitioning hints: links with equal values are likely to be connected, so they
    are co-located in the first pass.
    """
    passes = _contract(links, ranked=False)
    labels, label_count = passes.pop()
    while passes:
        child_labels, child_count = passes.pop()
        parent_labels = JoinSide.at_most(labels.toDF("label", "merged"), label_count)
        merged = lookup(child_labels, parent_labels, ["label"], "left")
        labels = merged.select("id", F.coalesce("merged", "label").alias("label"))
        label_count = child_count
    return labels


def locality_paths(links: DataFrame) -> DataFrame:
    """Return ``(id, path)``, a sort key that clusters linked nodes, even within a huge component.

    The path lists the groups the node was merged into, from coarsest to finest. Each group is
    connected and occupies a contiguous range of the sort order.
    """
    paths = None
    for groups, _ in reversed(_contract(links, ranked=True)):
        path = F.array("label", "rank")
        if paths is not None:
            groups = lookup(
                groups,
                JoinSide.of(save(paths.toDF("label", "above"))),
                ["label"],
                "left",
            )
            path = F.coalesce(F.concat("above", path), path)
        paths = groups.select("id", path.alias("path"))
    return paths


def _contract(links: DataFrame, ranked: bool) -> list[tuple[DataFrame, int]]:
    """Contract the graph and return each pass's ``(id, label[, rank])`` with its row count.

    The labels of one pass are the ids of the next.
    """
    # A node has at most one row per task, which bounds the window size.
    node_window = Window.partitionBy("id").orderBy("group")
    is_cross_group = F.col("group") != F.col("label")
    remaining, passes = save(links), []
    while True:
        groups = _merge_within_tasks(remaining, len(passes), ranked).select(
            "*",
            F.first("group").over(node_window).alias("label"),
            (F.row_number().over(node_window) == 1).alias("is_first"),
        )
        assignments = save(
            groups, nodes=F.count_if("is_first"), links=F.count_if(is_cross_group)
        )
        labels = assignments.frame.filter("is_first").drop("group", "is_first")
        passes.append((labels, assignments.metrics["nodes"]))
        if not assignments.metrics["links"]:
            return passes
        cross_group_links = (
            assignments.frame.filter(is_cross_group).select("group", "label").distinct()
        )
        remaining = remaining.replace(cross_group_links.toDF("src", "dst"))


def _merge_within_tasks(links: MaterializedTable, seed: int, ranked: bool) -> DataFrame:
    """Return ``(id, group[, rank])`` for the local components of each partition.

    Range partitioning avoids skew because a hub's links can span several partitions.
    """

    def hash_priority(endpoint: str) -> Column:
        return F.xxhash64(endpoint, F.lit(seed))

    hint_cols = [name for name in links.frame.columns if name not in ("src", "dst")]
    priorities = [hash_priority("src"), hash_priority("dst")]
    num_partitions = settings.estimate_num_partitions(
        links.frame.sparkSession, _ROWS_PER_LINK * links.rows
    )
    schema = "id long, group long, rank long" if ranked else "id long, group long"
    return (
        links.frame.repartitionByRange(
            num_partitions, *hint_cols, F.greatest(*priorities), F.least(*priorities)
        )
        .select("src", "dst")
        .mapInArrow(partial(_label_local_components, seed, ranked), schema)
    )


@runs_in_tasks
def _label_local_components(
    seed: int, ranked: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Label each node in a partition with the lowest-priority node of its local component.

    The result does not depend on row order, so task retries are deterministic.
    """
    pairs = [np.stack([batch["src"], batch["dst"]]) for batch in batches]
    if not pairs:
        return
    nodes = np.concatenate(pairs, axis=None)
    nodes.sort()
    nodes = nodes[np.r_[True, nodes[1:] != nodes[:-1]]]
    # Encode ids as 32-bit indices one batch at a time to avoid holding a second copy of the links.
    for batch_index, endpoints in enumerate(pairs):
        unique_ids, inverse = np.unique(endpoints, return_inverse=True)
        pairs[batch_index] = (
            np.searchsorted(nodes, unique_ids).astype(np.int32)[inverse].reshape(2, -1)
        )
    by_priority = np.argsort(hash_ids(nodes, seed.to_bytes(4, "little")))
    parent = np.arange(len(nodes), dtype=np.int32)
    position = np.empty(len(nodes), dtype=np.int32)
    position[by_priority] = parent
    nodes = nodes[by_priority]
    pairs = position[np.concatenate(pairs, axis=1)]
    del by_priority, position

    order = parent.copy()
    while pairs.size:
        np.minimum.at(parent, pairs.max(axis=0), pairs.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        pairs = parent[pairs]
        pairs = pairs[:, pairs[0] != pairs[1]]
        if ranked:
            order = order[np.argsort(parent[order], kind="stable")]
    ranks = {"rank": np.argsort(order)} if ranked else {}
    yield from pa.table({"id": nodes, "group": nodes[parent], **ranks}).to_batches(
        _BATCH_ROWS
    )
