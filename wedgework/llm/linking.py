"""Cluster similar items from hash buckets using only DataFrame operations.

Two items are linked if they share a bucket and pass an exact comparison. A group is a connected
component of those links. The result is the same as comparing all pairs in every bucket, but a large
cluster of similar items costs a few rows per member rather than one per pair:

1. Each member is compared with the bucket's pivot, the member with the largest total bucket size.
   In a cluster of near-duplicates, this is the one closest to the original.
2. The largest group in a bucket becomes its core, and only non-core members (outsiders) can add
   links that merge groups. They are compared with all members in rounds of geometrically increasing
   size. Sketches are compared inside a join, in tiles of bounded size, so only candidate pairs
   become rows.
3. Groups are merged after every round. A non-core member that matches one member in ``n`` joins the
   core after about ``n`` comparisons and skips the larger rounds that follow.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wedgework import settings
from wedgework.functions.numbers import total, uniform_hash
from wedgework.functions.rows import pooled, row_bytes, explode_rows
from wedgework.llm.shared_keys import find_shared_keys
from wedgework.operators.skew import KeySizes, JoinSide, balanced_join, lookup, matching
from wedgework.session import with_option
from wedgework.sources.scratch import MaterializedTable, save, scratch_scope

PairPredicate = Callable[[Column, Column], Column]

_ENDS = ["src", "dst"]
_GROUPS = ["src_group", "dst_group"]

# Few keys are shared, so counting them in separate passes keeps only one pass's shuffle on disk.
_COUNTING_PARTS = 3

# One exact comparison costs about as much as shuffling this many rows.
_ROWS_PER_TEST = 100

# The number of members per bucket in the first round, and the growth factor between rounds.
_FIRST_WAVE, _WAVE_GROWTH = 8, 16


@dataclass(frozen=True)
class Similarity:
    """The feature extractor and predicates used to compare items.

    ``describe`` takes the items that share a bucket and returns ``(node, sketch, content)`` for
    each. ``may_match`` is a cheap prefilter on two sketches, and ``matches`` is the exact comparison
    of two contents. Every false positive from the prefilter produces a wasted row.
    """

    describe: Callable[[MaterializedTable], DataFrame]
    may_match: PairPredicate
    matches: PairPredicate


def find_representatives(
    items: DataFrame, buckets: Sequence[Column], similarity: Similarity
) -> MaterializedTable:
    """Return ``(node, leader)`` per linked item; ``leader`` is its group's smallest ``first``.

    ``items`` is a materialized table with a unique 64-bit ``node`` and an orderable ``first``.
    ``buckets`` are an item's distinct 64-bit bucket keys.
    """
    bucket = F.explode(F.array(*buckets)).alias("bucket")
    # Nearly all keys are unique, so a task that aggregates too many of them would spill.
    num_partitions = settings.estimate_num_partitions(
        items.sparkSession, 4 * items.count() * len(buckets)
    )
    bucket_counts = (
        items.repartition(num_partitions, "node")
        .select(bucket)
        .groupBy("bucket")
        .count()
    )
    sizes = KeySizes.of(bucket_counts.filter("count > 1"))
    return _compute_representatives(
        items,
        save(_bucket_members(items.select("node", bucket), sizes)),
        sizes,
        similarity,
    )


def find_representatives_from_buckets(
    items: DataFrame, build_buckets: Callable[[], DataFrame], similarity: Similarity
) -> MaterializedTable:
    """Like :func:`find_representatives`, but each item may belong to any number of buckets.

    ``build_buckets`` materializes a table of distinct ``(node, bucket)`` rows. The table is deleted
    as soon as the members of the shared buckets are known.
    """
    with scratch_scope(items.sparkSession) as keep:
        assignments = build_buckets()
        shared_key_parts = find_shared_keys(assignments, _COUNTING_PARTS)
        sizes = KeySizes.of_stored(
            pooled(*(keep(part).frame for part in shared_key_parts))
        )
        members = keep(_bucket_members(assignments, sizes))
    return _compute_representatives(items, members, sizes, similarity)


def _bucket_members(assignments: DataFrame, sizes: KeySizes) -> DataFrame:
    total_bucket_size = F.sum("count").over(Window.partitionBy("node"))
    return sizes.lookup(assignments, sizes.frame, ["bucket"]).withColumn(
        "crowd", total_bucket_size
    )


def _compute_representatives(
    items: DataFrame,
    assignments: MaterializedTable,
    sizes: KeySizes,
    similarity: Similarity,
) -> MaterializedTable:
    members = _coalesce_if_small(assignments.frame, assignments.rows)
    nodes = JoinSide.of(save(members.select("node").distinct()))
    matcher = _PairMatcher(
        save(balanced_join(JoinSide(items), nodes, ["node"], "semi")), similarity
    )

    pivots = members.groupBy("bucket").agg(
        F.max(F.struct("crowd", "node"))["node"].alias("pivot")
    )
    non_pivots = _save(
        sizes.lookup(members, pivots, ["bucket"]).filter("node != pivot")
    ).frame
    pivot_pairs = _save(non_pivots.select("node", "pivot").toDF(*_ENDS).distinct())
    # The JVM does not JIT-compile longer methods, so a large sketch predicate must be split up.
    with with_option(items.sparkSession, "spark.sql.codegen.hugeMethodLimit", "8000"):
        groups = connected_groups(matcher.verified(matcher.plausible(pivot_pairs)))
        groups = _link_in_rounds(non_pivots.filter("count > 2"), groups, sizes, matcher)

    linked = _save(
        balanced_join(JoinSide(matcher.firsts), JoinSide.of(groups), ["node"])
    )
    representatives = save(
        linked.frame.groupBy("group").agg(F.min("first").alias("leader"))
    )
    return save(
        lookup(linked.frame, JoinSide.of(representatives), ["group"]).select(
            "node", "leader"
        )
    )


def _link_in_rounds(
    members: DataFrame,
    groups: MaterializedTable,
    sizes: KeySizes,
    matcher: _PairMatcher,
) -> MaterializedTable:
    """Merge groups until every matching pair within a bucket belongs to the same group."""
    rounds = [range(_FIRST_WAVE)]
    while rounds[-1].stop < sizes.largest:
        rounds.append(range(rounds[-1].stop, rounds[-1].stop * _WAVE_GROWTH))
    hash_position = F.floor(uniform_hash(0, "node") * F.col("count"))
    members = members.withColumns({"turn": hash_position, "is_inside": F.lit(False)})
    unresolved = None
    for round_range in rounds:
        if unresolved is None:
            unresolved = _find_unresolved_members(
                members.filter(F.col("count") > round_range.start),
                groups,
                sizes,
                rounds,
            )
        if unresolved.metrics[f"pairs{round_range.start}"]:
            pairs = matcher.plausible_in(round_range, unresolved)
            if (links := matcher.verified_between_groups(pairs)).rows:
                groups = _merged(groups, links)
                members = unresolved.frame
                unresolved = None
    return groups


def _find_unresolved_members(
    members: DataFrame, groups: MaterializedTable, sizes: KeySizes, rounds: list[range]
) -> MaterializedTable:
    """Return the members of buckets with multiple groups, with size metrics for each round.

    A member never leaves the core once it has joined. So for any two members still in different
    groups, at least one was outside the core during the other's round, and no pair is missed.
    """
    member_state = members.select("bucket", "node", "count", "turn", "is_inside")
    labelled = balanced_join(
        JoinSide(member_state), JoinSide.of(groups), ["node"], "left"
    )
    labelled = _save(labelled.withColumn("group", F.coalesce("group", "node")))
    cores = (
        labelled.frame.groupBy("bucket", "group")
        .agg(F.max("is_inside").alias("is_inside"), F.count("*").alias("size"))
        .groupBy("bucket")
        .agg(
            F.max(F.struct("is_inside", "size", "group")).alias("core"),
            F.sum("size").alias("n"),
        )
        .selectExpr("bucket", "core.group AS core", "n - core.size AS outsiders")
        .filter("outsiders > 0")
    )
    metrics = {"outsiders": F.count_if(~F.col("is_inside"))}
    for round_range in rounds:
        metrics[f"members{round_range.start}"] = F.count_if(_is_in_round(round_range))
        metrics[f"pairs{round_range.start}"] = total(
            F.when(_is_in_round(round_range), F.col("outsiders"))
        )
    joined = sizes.lookup(labelled.frame, cores, ["bucket"])
    unresolved = _save(
        joined.withColumn("is_inside", F.expr("group = core")).drop("core"), **metrics
    )
    labelled.folder.remove()
    return unresolved


def _is_in_round(round_range: range) -> Column:
    return F.col("turn").between(round_range.start, round_range.stop - 1)


def _merged(groups: MaterializedTable, links: MaterializedTable) -> MaterializedTable:
    """Merge the groups connected by ``links``, treating ungrouped nodes as singleton groups."""
    labels = connected_groups(links)
    label_mapping = JoinSide(labels.frame.toDF("group", "newer"), labels.bytes)
    joined = lookup(groups.frame, label_mapping, ["group"], "left")
    combined = joined.select("node", F.coalesce("newer", "group").alias("group")).union(
        labels.frame
    )
    return save(_coalesce_if_small(combined, groups.rows + labels.rows).distinct())


def connected_groups(links: MaterializedTable) -> MaterializedTable:
    """Compute the connected components of the ``(src, dst)`` links as ``(node, group)`` rows.

    ``group`` is one of the component's nodes. Each iteration relabels every node with the
    highest-degree node among itself and its neighbours, which contracts a star or clique to a
    single node. Ties are broken pseudo-randomly, so a chain loses a third of its nodes.
    """
    groups, iteration = None, 0
    while links.rows or groups is None:
        directed_edges = links.frame.select(
            explode_rows(["node", "group"], [_ENDS, _ENDS[::-1]])
        )
        degrees = KeySizes.count(directed_edges, ["group"])
        candidate_labels = degrees.lookup(
            directed_edges, degrees.frame, ["group"]
        ).unionByName(degrees.frame.withColumn("node", F.col("group")))
        best_label = F.max(
            F.struct("count", F.xxhash64("group", F.lit(iteration)), "group")
        )
        by_node = _coalesce_if_small(candidate_labels, links.rows).groupBy("node")
        labels = save(by_node.agg(best_label["group"].alias("group")))

        relabelled = links.frame
        for endpoint in _ENDS:
            relabelled = degrees.lookup(
                relabelled, labels.frame.toDF(endpoint, f"new_{endpoint}"), [endpoint]
            )
        endpoints = F.least("new_src", "new_dst"), F.greatest("new_src", "new_dst")
        links = _save(
            relabelled.filter("new_src != new_dst")
            .select(*endpoints)
            .toDF(*_ENDS)
            .distinct()
        )

        if groups is not None:
            label_mapping = JoinSide(labels.frame.toDF("group", "newer"), labels.bytes)
            joined = lookup(groups.frame, label_mapping, ["group"], "left")
            labels = save(
                joined.select("node", F.coalesce("newer", "group").alias("group"))
            )
        groups, iteration = labels, iteration + 1
    return groups


class _PairMatcher:
    """Stores candidate features and filters pairs with the similarity predicates."""

    def __init__(self, candidates: MaterializedTable, similarity: Similarity):
        features = similarity.describe(candidates)
        sketch_bytes = total(row_bytes(features.select("node", "sketch").schema))
        feature_table = save(features, sketch_bytes=sketch_bytes)
        self.firsts = candidates.frame.select("node", "first")
        self._sketches = JoinSide(
            feature_table.frame.select("node", "sketch"),
            feature_table.metrics["sketch_bytes"],
        )
        self._contents = JoinSide(
            feature_table.frame.select("node", "content"), feature_table.bytes
        )
        self._similarity = similarity

    def plausible(self, pairs: MaterializedTable) -> MaterializedTable:
        return _passing(pairs, self._sketches, self._similarity.may_match)

    def verified(self, pairs: MaterializedTable) -> MaterializedTable:
        num_partitions = settings.estimate_num_partitions(
            pairs.frame.sparkSession, _ROWS_PER_TEST * pairs.rows
        )
        repartitioned = replace(pairs, frame=pairs.frame.repartition(num_partitions))
        return _passing(repartitioned, self._contents, self._similarity.matches)

    def plausible_in(
        self, round_range: range, unresolved: MaterializedTable
    ) -> MaterializedTable:
        """Find candidate pairs between non-core members and this round's members.

        The result has columns ``(src, dst, src_group, dst_group)``.
        """
        spark = unresolved.frame.sparkSession
        metrics = unresolved.metrics
        tile_side = math.isqrt(settings.task_rows(spark))
        num_partitions = settings.estimate_num_partitions(
            spark, metrics[f"pairs{round_range.start}"]
        )
        sizes = {
            "src": F.col("outsiders"),
            "dst": F.least("count", F.lit(round_range.stop)) - round_range.start,
        }
        join_keys = ["bucket", "src_tile", "dst_tile"]

        def assign_tiles(
            condition: Column, rows: int, side: str, other_side: str
        ) -> DataFrame:
            selected = JoinSide.at_most(unresolved.frame.filter(condition), rows)
            num_tiles, num_other_tiles = (
                F.ceil(sizes[endpoint] / tile_side) for endpoint in (side, other_side)
            )
            return (
                balanced_join(selected, self._sketches, ["node"])
                .select(
                    "bucket",
                    F.pmod(F.xxhash64("node"), num_tiles).alias(f"{side}_tile"),
                    F.explode(F.sequence(F.lit(0), num_other_tiles - 1)).alias(
                        f"{other_side}_tile"
                    ),
                    F.struct("node", "group", "turn", "is_inside", "sketch").alias(
                        side
                    ),
                )
                .repartition(num_partitions, *join_keys)
            )

        is_non_core = ~F.col("is_inside") & (F.col("count") > round_range.start)
        non_core_members = assign_tiles(is_non_core, metrics["outsiders"], "src", "dst")
        round_members = assign_tiles(
            _is_in_round(round_range),
            metrics[f"members{round_range.start}"],
            "dst",
            "src",
        )
        # Compare two non-core members only once, in the round of the one with the lower turn.
        dst_precedes_src = (
            "dst.turn < src.turn OR dst.turn = src.turn AND dst.node < src.node"
        )
        endpoints = [
            F.struct(f"{endpoint}.group", f"{endpoint}.node") for endpoint in _ENDS
        ]
        low = F.least(*endpoints)
        high = F.greatest(*endpoints)
        return _save(
            non_core_members.join(round_members.hint("merge"), join_keys)
            .filter(f"src.group != dst.group AND (dst.is_inside OR {dst_precedes_src})")
            .filter(
                self._similarity.may_match(F.col("src.sketch"), F.col("dst.sketch"))
            )
            .select(low["node"], high["node"], low["group"], high["group"])
            .toDF(*_ENDS, *_GROUPS)
        )

    def verified_between_groups(self, pairs: MaterializedTable) -> MaterializedTable:
        """Return the ``(src, dst)`` groups linked by at least one verified pair.

        One candidate per pair of groups is checked first, since that is usually enough.
        """
        if not pairs.rows:
            return pairs
        first_pairs = pairs.frame.groupBy(*_GROUPS).agg(
            F.min(F.struct(*_ENDS)).alias("pair")
        )
        probe_pairs = _save(first_pairs.select("pair.*", *_GROUPS))
        links = self.verified(probe_pairs)
        if links.rows < probe_pairs.rows:
            failed = _save(
                balanced_join(
                    JoinSide.of(probe_pairs), JoinSide.of(links), _GROUPS, "anti"
                )
            )
            remaining = lookup(pairs.frame, JoinSide.of(failed), _GROUPS, "semi")
            remaining = _save(
                balanced_join(
                    JoinSide(remaining), JoinSide.of(failed), _ENDS, "anti"
                ).distinct()
            )
            if remaining.rows:
                links = _save(links.frame.unionByName(self.verified(remaining).frame))
        return replace(links, frame=links.frame.select(*_GROUPS).toDF(*_ENDS))


def _passing(
    pairs: MaterializedTable, values: JoinSide, test: PairPredicate
) -> MaterializedTable:
    if not pairs.rows:
        return pairs
    src, dst = (
        JoinSide(values.frame.toDF(endpoint, f"{endpoint}_value"), values.bytes)
        for endpoint in _ENDS
    )
    if JoinSide.of(pairs).fits() and not values.fits():
        # With few pairs, prefilter the values so only the required ones are shuffled, and only once.
        joined = balanced_join(JoinSide.of(pairs), src, ["src"])
        dst = JoinSide(
            matching(dst.frame, JoinSide(pairs.frame.select("dst"), pairs.bytes))
        )
    else:
        joined = lookup(pairs.frame, src, ["src"])
    joined = lookup(joined, dst, ["dst"], keys_like=pairs.frame)
    matched = joined.filter(test(F.col("src_value"), F.col("dst_value")))
    return _save(matched.select(*pairs.frame.columns))


def _save(frame: DataFrame, **metrics: Column) -> MaterializedTable:
    saved = save(frame, **metrics)
    return replace(saved, frame=_coalesce_if_small(saved.frame, saved.rows))


def _coalesce_if_small(frame: DataFrame, rows: int) -> DataFrame:
    """Coalesce a small table of ids to one partition to avoid a shuffle when grouping it."""
    return (
        frame.coalesce(1)
        if rows <= settings.task_rows(frame.sparkSession) // 10
        else frame
    )
