"""Maximal clique enumeration: complete subgraphs that cannot be extended by another vertex."""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wedgework import settings
from wedgework.functions.tasks import runs_in_tasks
from wedgework.operators.forward_index import ForwardIndex
from wedgework.operators.graph import Graph
from wedgework.operators.skew import JoinSide

_ROWS_PER_CHUNK = 128
_OUTPUT_BATCH_SIZE = 10_000

# Limit the splits per search, since each one gets a copy of the neighborhood.
_MAX_SPLITS = 32
_BRANCHES_PER_SPLIT = 4


def maximal_cliques(graph: Graph, min_size: int = 5) -> DataFrame:
    """Return ``(members)``, the ascending ids of each maximal clique of at least ``min_size``.

    Each vertex searches for the cliques in which it has the lowest rank. This needs only the edges
    among its higher-ranked neighbors, which are few even for a hub. If a lower-ranked vertex can
    extend such a clique, the clique is a suffix of one found by that vertex, so grouping by members
    filters it out. No task loads the full neighborhood of a hub.

    A neighborhood is read as one row per second vertex and stored as bitsets. Searches of large
    neighborhoods are split across several tasks.
    """
    if min_size < 3:
        raise ValueError("min_size must be at least 3")
    index = ForwardIndex.of(graph)
    wedges_sql = "size(neighbors) / 2 * size(neighbors)"
    splits_sql = f"int(least(ceil({wedges_sql} / {settings.get_hot_key_threshold(graph.spark)}), {_MAX_SPLITS}))"
    split_window = Window.partitionBy("a", "share")
    neighborhoods = (
        index.fans(JoinSide(index.tails("place", f"{splits_sql} AS shares")))
        .withColumn("share", F.explode(F.sequence(F.lit(0), F.col("shares") - 1)))
        .repartition(
            settings.estimate_num_partitions(graph.spark, index.wedge_count),
            "a",
            "share",
        )
        .withColumn("widest", F.max(F.size("tops")).over(split_window))
        .withColumn("fans", F.count("*").over(split_window))
        .filter(F.least("widest", "fans") >= min_size - 2)
        .sortWithinPartitions("a", "share", "place")
        .select("a", "share", "shares", "b", "tops")
    )

    def find_cliques(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        clique_iter = (
            [apex, *clique]
            for (apex, *split_args), fans in groupby(
                _rows(batches), itemgetter("a", "share", "shares")
            )
            for clique in _bron_kerbosch(fans, min_size - 1, *split_args)
        )
        while cliques := list(islice(clique_iter, _OUTPUT_BATCH_SIZE)):
            yield pa.record_batch({"ranked": pa.array(cliques, pa.list_(pa.int64()))})

    suffix_starts = F.explode(
        F.sequence(F.lit(1), F.size("ranked") - min_size + 1)
    ).alias("start")
    suffix_members = F.sort_array(F.slice("ranked", F.col("start"), F.size("ranked")))
    return (
        neighborhoods.mapInArrow(find_cliques, "ranked array<long>")
        .select("ranked", suffix_starts)
        .groupBy(suffix_members.alias("members"))
        .agg(F.max("start").alias("start"))
        .filter(F.col("start") == 1)
        .select("members")
    )


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_CHUNK):
            yield from batch.slice(start, _ROWS_PER_CHUNK).to_pylist()


@runs_in_tasks
def _bron_kerbosch(
    fans: Iterator[dict], min_size: int, share: int, shares: int
) -> Iterator[list[int]]:
    """Yield a neighborhood's maximal cliques for split ``share`` of ``shares``, each in rank order.

    Uses Bron-Kerbosch with pivoting on bitsets. Every split expands the same initial branches
    breadth-first, then searches only those assigned to it. ``fans`` must be in rank order. Vertices
    without their own row have no higher-ranked neighbor here, so they sort last in any clique.
    """
    bit_indices = {}
    ranks = {}
    adjacency = defaultdict(int)
    for fan in fans:
        ranks[fan["b"]] = len(ranks)
        src, *dsts = (
            bit_indices.setdefault(vertex, len(bit_indices))
            for vertex in [fan["b"], *fan["tops"]]
        )
        for dst in dsts:
            adjacency[src] |= 1 << dst
            adjacency[dst] |= 1 << src
    vertices = list(bit_indices)

    core = (1 << len(vertices)) - 1
    while low_degree := [
        n
        for n in _iter_set_bits(core)
        if (adjacency[n] & core).bit_count() < min_size - 1
    ]:
        core -= sum(1 << idx for idx in low_degree)

    pending = deque([(0, core, 0)])
    before_split = shares > 1
    while pending:
        clique, candidates, excluded = (
            pending.popleft() if before_split else pending.pop()
        )
        if (clique | candidates).bit_count() < min_size:
            continue
        if not candidates | excluded:
            if share == 0 or not before_split:
                members = (vertices[idx] for idx in _iter_set_bits(clique))
                yield sorted(members, key=lambda vertex: ranks.get(vertex, len(ranks)))
            continue
        neighbor_masks = (
            adjacency[idx] & candidates for idx in _iter_set_bits(candidates | excluded)
        )
        for idx in _iter_set_bits(candidates & ~max(neighbor_masks, key=int.bit_count)):
            bit, neighbors = 1 << idx, adjacency[idx]
            pending.append((clique | bit, candidates & neighbors, excluded & neighbors))
            candidates ^= bit
            excluded |= bit
        if before_split and len(pending) >= _BRANCHES_PER_SPLIT * shares:
            pending = deque(islice(pending, share, None, shares))
            before_split = False


def _iter_set_bits(bits: int) -> Iterator[int]:
    while bits:
        lowest_bit = bits & -bits
        yield lowest_bit.bit_length() - 1
        bits ^= lowest_bit
