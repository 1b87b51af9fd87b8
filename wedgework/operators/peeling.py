"""Graph peeling: the shared algorithm behind k-core and k-truss decomposition.

Elements are members of small groups: vertices of edges, or edges of triangles. An element's level
is the largest k for which it belongs to a set in which each element has k fully contained groups.

Each element's upper bound starts at its group count and is repeatedly lowered to its h-index: the
largest k such that k of its groups have no member below k. At convergence, the bounds equal the
levels (Sariyuce, Seshadhri and Pinar, "Local Algorithms for Hierarchical Dense Subgraph
Discovery", 2018). Updates mostly propagate between elements with the same bound, so these are
colocated in one task where possible. A long cascade then converges locally instead of costing one
Spark job per step.

In a graph that is too large for one task, cascades initially span all tasks for dozens of steps.
Those steps run as sweeps over blocks that are partitioned once and exchange only their bounds.
The sweeps continue while the total decrease per sweep keeps shrinking, usually until convergence.

A level that is too large for one task is partitioned by connectivity once its cascades prove to be
long. Its elements are ordered so that neighbors stay close, and each pass recomputes the ranges
adjacent to the latest updates. The ranges grow with each pass, so the number of passes is roughly
logarithmic in the length of a cascade, plus a few for every task that it fills.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wedgework import settings
from wedgework.functions.numbers import integer_divide, total
from wedgework.functions.rows import pooled, explode_rows
from wedgework.functions.tasks import runs_in_tasks
from wedgework.operators.blocks import BlockRows, UpdateRule, KeyedSums, in_blocks
from wedgework.operators.components import locality_paths
from wedgework.operators.ranking import with_offset
from wedgework.operators.skew import KeySizes, JoinSide, balanced_join, matching
from wedgework.sources.scratch import MaterializedTable, eager_shuffle_cleanup, save

# Incremental processing pays off when a pass updates less than this fraction of all elements.
_FEW_FALLS = 0.02

# Offsets are computed on the third incremental pass and refreshed periodically as levels change.
_FIRST_LINE, _PASSES_PER_LINE = 3, 16
_STRETCH_GROWTH = 8
_PASSES_PER_REWRITE = 16

# Stop sweeping if the decrease has not halved in this many sweeps per bit of the largest decrease.
_PATIENCE = 2

# Runs of 16 ids share a block, so fewer bounds are shuffled when neighbors have nearby ids.
_RUN_BITS = 4


def peeling_levels(
    groups: DataFrame, sizes: KeySizes, *, only: int | None = None
) -> DataFrame:
    """Return ``(id, size, level)`` for every element.

    Each column of ``groups`` holds the 64-bit id of one member, and the table should be cheap to
    reread. ``sizes`` holds the group count of each element. If ``only`` is set, elements that
    reach that level are assigned exactly that level, and all others get 0.
    """
    estimates, converged = _estimate_bounds(groups, sizes, only)
    bounds = _with_sizes(estimates, sizes, only)
    return bounds if converged else _propagate_bounds(groups, sizes, bounds, only)


def groups_at_level(groups: DataFrame, sizes: KeySizes, level: int) -> DataFrame:
    """Return ``(id, count)`` for elements reaching ``level``, counting only groups among them."""
    estimates, converged = _estimate_bounds(groups, sizes, level, counting=True)
    if converged:
        return estimates.toDF("id", "count").filter("count > 0")
    levels = _propagate_bounds(
        groups, sizes, _with_sizes(estimates, sizes, level), level
    )
    members = levels.filter("level > 0").select("id")
    for name in groups.columns:
        groups = sizes.lookup(groups, members.toDF(name), [name], "semi")
    return _count_memberships(groups).frame


def _with_sizes(
    estimates: DataFrame | None, sizes: KeySizes, only: int | None
) -> DataFrame:
    """Return ``(id, size, level)``, using the sizes as bounds if there are no estimates."""
    elements = sizes.frame.toDF("id", "size")
    if estimates is not None:
        return elements.join(estimates.hint("merge"), "id")
    bound = (
        F.col("size") if only is None else (F.col("size") >= only).cast("long") * only
    )
    return elements.withColumn("level", bound)


def _propagate_bounds(
    groups: DataFrame, sizes: KeySizes, bounds: DataFrame, only: int | None
) -> DataFrame:
    """Lower the bounds until they converge, keeping each level in as few tasks as possible."""
    state = _BoundsState(save(bounds))
    work = _WorkingSet(groups, sizes, state.frame, F.col("level") > 1)
    offsets = None
    incremental_passes = 0
    while True:
        updates = save(
            _lower(work, only or 0), landed=F.min("level"), left=F.max("previous")
        )
        if not updates.rows:
            return state.frame
        state.record(updates)

        # A decrease only removes support from the levels it crosses, so this range never widens.
        is_active = F.col("level").between(
            updates.metrics["landed"] + 1, updates.metrics["left"]
        )
        work = _WorkingSet(groups, sizes, state.frame, is_active)
        if updates.rows < sizes.table.rows * _FEW_FALLS and _has_split_level(work):
            incremental_passes += 1
            if incremental_passes % _PASSES_PER_LINE == _FIRST_LINE:
                offsets = _membership_offsets(work)
            neighbors = _count_memberships(
                _filter_groups_by_members(
                    JoinSide(updates.frame.select("id"), updates.bytes), work
                )
            )
            work = _restrict_working_set(
                work, _expand_to_ranges(neighbors.table, offsets, incremental_passes)
            )


def _estimate_bounds(
    groups: DataFrame, sizes: KeySizes, only: int | None, counting: bool = False
) -> tuple[DataFrame | None, bool]:
    """Return an upper bound for every element as ``(id, level)``, and whether the bounds converged.

    On convergence, ``counting`` replaces each element's level with the number of its groups that
    have no member at 0. The sweeps are skipped if the groups fit in a single task.
    """
    spark = groups.sparkSession
    member_cols = groups.columns
    if sizes.total <= settings.task_rows(spark):
        return None, False
    columns = ["id", *(f"partner_{n}" for n in range(1, len(member_cols)))]
    memberships = groups.select(
        explode_rows(
            columns,
            (member_cols[n:] + member_cols[:n] for n in range(len(member_cols))),
        )
    )
    num_blocks = settings.estimate_num_partitions(spark, sizes.total * len(member_cols))
    rule = UpdateRule(
        _count_groups_by_min_bound,
        partial(_extract_bounds, only),
        _h_index,
        measure=np.sum,
    )
    with in_blocks(
        memberships, num_blocks, sizes.hot(["id"]), run_bits=_RUN_BITS
    ) as blocks:
        state, bound_sums, decreases = save(blocks.step(rule, None)), [], []
        while not decreases or _is_converging(decreases):
            with eager_shuffle_cleanup(spark):
                state = state.replace(
                    blocks.step(rule, state.frame), height=total("measure")
                )
            bound_sums.append(state.metrics["height"])
            decreases = [before - after for before, after in pairwise(bound_sums)]
        if counting and not decreases[-1]:
            final_rule = UpdateRule(
                _count_surviving_groups, lambda counts: counts.amount
            )
        else:
            final_rule = rule._replace(
                value=lambda supported: rule.value(supported).astype(np.int64)
            )
        final_state = state.replace(blocks.step(rule, state.frame, final_rule))
    return (
        blocks.values(final_rule, final_state.frame, "long").toDF("id", "level"),
        not decreases[-1],
    )


def _is_converging(decreases: list[int]) -> bool:
    """Check that bounds are still decreasing, at a slowing rate. On a chain, the rate is constant."""
    patience = _PATIENCE * max(decreases).bit_length()
    earlier = decreases[:-patience]
    recent = decreases[-patience:]
    return decreases[-1] > 0 and (not earlier or 2 * min(recent) <= min(earlier))


def _count_groups_by_min_bound(rows: BlockRows, bounds: np.ndarray | None) -> KeyedSums:
    """Count each element's groups by the minimum bound of their members.

    Groups below the element's own bound only matter when too few others support that bound.
    """
    elements = np.arange(len(rows.owners), dtype=np.int32)
    if bounds is None:
        return KeyedSums(
            elements, np.full_like(elements, np.iinfo(np.int32).max), rows.lengths
        )
    owner_bounds = bounds[rows.owners]
    min_partner_bounds = bounds[rows.partners].min(axis=0)
    is_below_bound = min_partner_bounds < np.repeat(owner_bounds, rows.lengths)
    support_counts = rows.lengths - rows.sums(is_below_bound)
    below_bound_indices = np.flatnonzero(
        is_below_bound & np.repeat(support_counts < owner_bounds, rows.lengths)
    )
    return KeyedSums(
        np.r_[elements, np.repeat(elements, rows.lengths)[below_bound_indices]],
        np.r_[owner_bounds, min_partner_bounds[below_bound_indices]],
        np.r_[support_counts, np.ones_like(below_bound_indices)],
    )


def _h_index(strengths: KeyedSums) -> KeyedSums:
    """Return each element's largest k such that k of its groups have a bound of at least k."""
    starts, lengths = strengths.runs()
    cumulative_counts = np.cumsum(strengths.amount)
    suffix_counts = (
        np.repeat(cumulative_counts[starts + lengths - 1], lengths)
        - cumulative_counts
        + strengths.amount
    )
    h_index = np.maximum.reduceat(np.minimum(strengths.key, suffix_counts), starts)
    return KeyedSums(strengths.owner[starts], h_index, h_index)


def _extract_bounds(only: int | None, supported: KeyedSums) -> np.ndarray:
    return (supported.key if only is None else (supported.key >= only) * only).astype(
        np.int32
    )


def _count_surviving_groups(rows: BlockRows, levels: np.ndarray) -> KeyedSums:
    counts = rows.sums(levels[rows.partners].min(axis=0) > 0)
    return KeyedSums.of_sums(counts * (levels[rows.owners] > 0))


class _BoundsState:
    """The bounds of all elements, stored as a snapshot plus periodically compacted updates."""

    def __init__(self, snapshot: MaterializedTable):
        self._stored = snapshot
        self._falls = []
        self.frame = snapshot.frame

    def record(self, updates: MaterializedTable) -> None:
        self._falls.append(updates)
        min_levels = (
            pooled(*(table.frame for table in self._falls))
            .groupBy("id")
            .agg(F.min("level"))
        )
        update_count = sum(table.rows for table in self._falls)
        changes = JoinSide.at_most(min_levels.toDF("id", "fallen"), update_count)
        joined = balanced_join(JoinSide(self._stored.frame), changes, ["id"], "left")
        self.frame = joined.select(
            "id", "size", F.coalesce("fallen", "level").alias("level")
        )
        has_many_updates = (
            updates.rows >= self._stored.rows * _FEW_FALLS or not changes.fits()
        )
        if has_many_updates or len(self._falls) == _PASSES_PER_REWRITE:
            self._stored, self._falls = self._stored.replace(self.frame), []
            self.frame = self._stored.frame


class _WorkingSet(NamedTuple):
    """Inputs to a pass: all elements, a filter for the active ones, and at least their groups."""

    groups: DataFrame
    sizes: KeySizes
    state: DataFrame
    in_doubt: Column
    is_narrowed: bool = False


def _has_split_level(work: _WorkingSet) -> bool:
    max_task_rows = settings.task_rows(work.state.sparkSession)
    return (
        work.sizes.total > max_task_rows
        and not _level_sizes(work).filter(F.col("length") > max_task_rows).isEmpty()
    )


def _filter_groups_by_members(members: JoinSide, work: _WorkingSet) -> DataFrame:
    member_cols = work.groups.columns
    by_member = work.groups.select(
        F.explode(F.array(*member_cols)).alias("id"), *member_cols
    )
    skewed = JoinSide(by_member, hot=[work.sizes.hot(["id"])])
    return balanced_join(skewed, members, ["id"], "semi").select(*member_cols)


def _count_memberships(groups: DataFrame) -> KeySizes:
    return KeySizes.count(
        groups.select(F.explode(F.array(*groups.columns)).alias("id")), ["id"]
    )


def _membership_offsets(work: _WorkingSet) -> DataFrame:
    """Return ``(id, spot)``: cumulative membership offsets of active elements in locality order."""
    groups = work.groups
    member_cols = work.groups.columns
    active = save(work.state.filter(work.in_doubt))
    non_hubs = active.frame.filter(
        F.col("size") <= settings.get_hot_key_threshold(groups.sparkSession)
    )
    for name in member_cols:
        levels = non_hubs.select("id", "level").toDF(name, f"{name}_level")
        groups = work.sizes.lookup(groups, levels, [name], "left")
    member_pairs = (
        [a, b, F.expr(f"{a}_level = {b}_level")]
        for a, b in combinations(member_cols, 2)
    )
    same_level_edges = (
        groups.select(explode_rows(["src", "dst", "alike"], member_pairs))
        .filter("alike")
        .drop("alike")
    )
    with_paths = active.frame.join(
        locality_paths(same_level_edges).hint("merge"), "id", "left"
    )
    offsets = with_offset(with_paths, active.rows, ["path", "id"], "size", "spot")
    return save(offsets.select("id", "spot")).frame


def _expand_to_ranges(
    elements: MaterializedTable, offsets: DataFrame | None, incremental_passes: int
) -> JoinSide:
    """Return ``(id, stretch)`` for ``elements``, expanded to their full ranges if offsets exist."""
    if offsets is None:
        return JoinSide(
            elements.frame.selectExpr("id", "id AS stretch"), elements.bytes
        )
    max_range_size = math.ceil(settings.task_rows(offsets.sparkSession) / 2)
    range_size = min(_STRETCH_GROWTH**incremental_passes, max_range_size)
    # Shift the range boundaries on every pass so that none stalls a cascade twice.
    range_id = integer_divide(
        F.col("spot") + range_size * (incremental_passes % 3) // 3, range_size
    )
    element_ranges = offsets.select("id", range_id.alias("stretch"))
    affected_ranges = matching(
        element_ranges, JoinSide(elements.frame.select("id"), elements.bytes)
    ).select("stretch")
    return JoinSide.of(
        save(matching(element_ranges, JoinSide(affected_ranges, elements.bytes)))
    )


def _restrict_working_set(work: _WorkingSet, candidates: JoinSide) -> _WorkingSet:
    """Restrict a pass to ``candidates`` so that it scans the graph instead of shuffling it."""
    state = balanced_join(JoinSide(work.state), candidates, ["id"], "left")
    is_active = work.in_doubt & F.col("stretch").isNotNull()
    members = JoinSide(state.filter(is_active).select("id"), candidates.bytes)
    groups = save(_filter_groups_by_members(members, work).distinct()).frame
    return _WorkingSet(
        groups, _count_memberships(groups), state, is_active, is_narrowed=True
    )


def _level_sizes(work: _WorkingSet) -> DataFrame:
    """Return ``(level, length)``: the membership count of the active elements at each level.

    Distinct levels sum to at most the total membership count, so the result has fewer than
    ``sqrt(2 * memberships)`` rows.
    """
    return (
        work.state.filter(work.in_doubt)
        .groupBy("level")
        .agg(F.sum("size").alias("length"))
    )


def _lower(work: _WorkingSet, floor: int) -> DataFrame:
    """Return ``(id, level, previous)`` for bounds that decrease. Those below ``floor`` become 0."""
    num_blocks = settings.estimate_num_partitions(
        work.state.sparkSession, work.sizes.total
    )
    assignments = _with_blocks(work, num_blocks)
    if work.is_narrowed:
        members = JoinSide(work.sizes.frame.select("id"), work.sizes.table.bytes)
        assignments = save(matching(assignments, members)).frame
    return (
        _build_memberships(work.groups, work.sizes, assignments)
        .repartitionById(num_blocks, "block")
        .mapInArrow(
            partial(_lower_until_stable, floor), "id long, level long, previous long"
        )
    )


def _with_blocks(work: _WorkingSet, num_blocks: int) -> DataFrame:
    """Return ``(id, level, is_hub, block)``, with a null block for inactive elements.

    Levels are sorted and divided evenly into blocks by cumulative membership count.
    A level is only split if it is too large for one task.
    """
    spark = work.state.sparkSession
    level_window = Window.orderBy("level")
    full_window = level_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    level_offsets = _level_sizes(work).select(
        "*",
        (F.sum("length").over(level_window) - F.col("length")).alias("start"),
        F.sum("length").over(full_window).alias("line"),
    )
    num_splits = F.ceil(F.col("length") / settings.task_rows(spark))
    split_id = F.pmod(F.xxhash64("stretch" if work.is_narrowed else "id"), num_splits)
    midpoint = F.col("start") + F.col("length") * (split_id + 0.5) / num_splits
    block_id = F.floor(midpoint / F.col("line") * num_blocks).cast("int")
    return work.state.join(F.broadcast(level_offsets), "level", "left").select(
        "id",
        "level",
        (F.col("size") > settings.get_hot_key_threshold(spark)).alias("is_hub"),
        F.when(work.in_doubt, block_id).alias("block"),
    )


def _build_memberships(
    groups: DataFrame, sizes: KeySizes, assignments: DataFrame
) -> DataFrame:
    """Return ``(block, id, level, cap, partner_*, copies)`` for each active member of each group.

    Other members in the same block are listed as partners, since their levels may decrease during
    the pass. The rest only contribute to the fixed ``cap``. A hub lists no partners, so its rows
    are aggregated to one per cap before the shuffle.
    """
    member_cols = groups.columns
    for name in member_cols:
        member_attrs = assignments.toDF(
            name, f"{name}_level", f"{name}_is_hub", f"{name}_block"
        )
        groups = sizes.lookup(groups, member_attrs, [name])

    def build_membership_row(owner: str) -> list[Column | str]:
        partners = []
        for other in member_cols:
            if other != owner:
                same_block = F.col(f"{owner}_block") == F.col(f"{other}_block")
                is_partner = (
                    same_block & ~F.col(f"{owner}_is_hub") & ~F.col(f"{other}_is_hub")
                )
                partners.append(
                    F.when(is_partner, F.col(other)).otherwise(F.col(owner))
                )
        cap = F.least(*(f"{name}_level" for name in member_cols))
        return [
            f"{owner}_is_hub",
            f"{owner}_block",
            owner,
            f"{owner}_level",
            cap,
            *partners,
        ]

    columns = [
        "block",
        "id",
        "level",
        "cap",
        *(f"partner_{n}" for n in range(1, len(member_cols))),
    ]
    memberships = explode_rows(
        ["is_hub", *columns], map(build_membership_row, member_cols)
    )
    rows = groups.select(memberships).dropna(subset="block")
    non_hub_rows = rows.filter(~F.col("is_hub")).select(
        *columns, F.lit(1).cast("long").alias("copies")
    )
    if sizes.largest <= settings.get_hot_key_threshold(groups.sparkSession):
        return non_hub_rows
    return non_hub_rows.union(rows.filter("is_hub").groupBy(*columns).count())


@runs_in_tasks
def _lower_until_stable(
    floor: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Lower one block's levels to a fixed point, revisiting only partners of updated elements."""
    batches = list(batches)
    if not batches:
        return
    table = pa.Table.from_batches(batches).sort_by("id")
    owner_ids, cap, copies = (
        table[name].to_numpy() for name in ("id", "cap", "copies")
    )
    starts = np.flatnonzero(np.r_[True, owner_ids[1:] != owner_ids[:-1]])
    ids = owner_ids[starts]
    lengths = np.diff(starts, append=len(owner_ids))
    partner_ids = [
        table[name] for name in table.column_names if name.startswith("partner")
    ]
    partners = np.searchsorted(ids, np.stack(partner_ids))
    previous_levels = table["level"].to_numpy()[starts]

    levels = previous_levels.copy()
    active = np.arange(len(ids))
    while active.size:
        # Gather the row indices of the active elements, grouped by element.
        owner = np.repeat(np.arange(active.size), lengths[active])
        offsets = np.cumsum(lengths[active]) - lengths[active]
        row_indices = np.arange(owner.size) + (starts[active] - offsets)[owner]
        # A group's bound is the minimum over its members. Compute the h-index of these bounds.
        group_bounds = np.minimum(
            cap[row_indices], levels[partners[:, row_indices]].min(axis=0)
        )
        descending_order = np.argsort(
            owner * (group_bounds.max() + 1) - group_bounds, kind="stable"
        )
        counts = copies[row_indices[descending_order]]
        cumulative_counts = np.cumsum(counts)
        cumulative_counts -= (cumulative_counts - counts)[offsets][owner]
        h_index = np.maximum.reduceat(
            np.minimum(group_bounds[descending_order], cumulative_counts), offsets
        )
        h_index[h_index < floor] = 0
        decreased = h_index < levels[active]
        levels[active[decreased]] = h_index[decreased]
        active = np.unique(partners[:, row_indices[decreased[owner]]])
    decreased = levels < previous_levels
    yield pa.record_batch(
        {
            "id": ids[decreased],
            "level": levels[decreased],
            "previous": previous_levels[decreased],
        }
    )
