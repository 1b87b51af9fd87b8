"""Incremental graph updates computed from a batch of changes.

Arc events produce edge changes: rows ``(src, dst, change)`` with ``src <= dst`` and a change of +1
or -1. Degree and triangle changes are derived from these. If a batch is small enough to broadcast,
only the stored rows in its neighbourhood are read. A larger batch triggers a full scan, with most
unrelated rows filtered out before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wedgework.functions.rows import pooled
from wedgework.operators.edges import adjacency, canonicalize, drop_loops, symmetrize
from wedgework.operators.graph import Graph, explode_endpoints
from wedgework.operators.neighbors import common_neighbors
from wedgework.operators.skew import JoinSide, balanced_join, sparse_left_join
from wedgework.sources.scratch import MaterializedTable, save
from wedgework.sources.store import View


def filter_valid_events(events: DataFrame) -> DataFrame:
    """Return ``(src, dst, present, event_time, event_id)`` for valid add and remove events."""
    valid_events = events.dropna(subset=["src", "dst", "event_time"]).filter(
        "op IN ('add', 'remove')"
    )
    return valid_events.selectExpr(
        "src", "dst", "op = 'add' AS present", "event_time", "event_id"
    )


@dataclass(frozen=True)
class ArcChanges:
    """Arcs whose latest event changes in a batch, materialized by unordered vertex pair."""

    pairs: MaterializedTable

    @classmethod
    def of(cls, stored_arcs: View, events: DataFrame) -> ArcChanges:
        """Compare raw events with stored arcs in the output schema of :func:`filter_valid_events`.

        The latest event by time, then id, determines an arc's state. Crawled arcs have neither
        field, so any event supersedes them. Removed arcs are kept as tombstones so that a
        late-arriving add cannot restore them.
        """
        order_cols = ["event_time", "event_id"]
        latest = save(
            filter_valid_events(events)
            .groupBy("src", "dst")
            .agg(F.max(F.struct(*order_cols, "present")).alias("last"))
            .select("src", "dst", "last.*")
        )
        affected_keys = JoinSide.at_most(
            symmetrize(latest.frame.select("src", "dst")), 2 * latest.rows
        )
        versions = pooled(
            stored_arcs.matching(affected_keys).withColumn("stored", F.lit(True)),
            latest.frame.withColumn("stored", F.lit(False)),
        )
        # Ties go to the stored version, which makes replaying an event idempotent.
        version = F.struct(*order_cols, "stored", "present", "src", "dst").alias(
            "claim"
        )
        latest_per_direction = F.expr(
            "array_compact(array(max(claim) FILTER (WHERE claim.src <= claim.dst),"
            " max(claim) FILTER (WHERE claim.src > claim.dst)))"
        )
        linked_before = F.expr("bool_or(claim.stored AND claim.present)")
        pairs = (
            canonicalize(versions.select("src", "dst", version))
            .groupBy("src", "dst")
            .agg(latest_per_direction.alias("winners"), linked_before.alias("before"))
        )
        linked_after = F.array_contains("winners.present", True)
        pair_changes = pairs.select(
            "src",
            "dst",
            (linked_after.cast("int") - F.col("before").cast("int")).alias("change"),
            F.filter("winners", lambda arc: ~arc["stored"]).alias("arcs"),
        )
        return cls(save(pair_changes.filter(F.size("arcs") > 0)))

    def arcs(self) -> DataFrame:
        """Return the rows to upsert into the stored arcs."""
        return self.pairs.frame.select(F.inline("arcs")).drop("stored")

    def edges(self) -> JoinSide:
        """Return the edge changes: pairs that gained their first arc or lost their last."""
        changed = self.pairs.frame.filter(F.col("change") != 0).select(
            "src", "dst", "change"
        )
        return JoinSide.at_most(changed, self.pairs.rows)


def new_edges(stored_adjacency: View, edges: DataFrame) -> JoinSide:
    """Return a +1 change for each edge that is not yet stored. ``edges`` must be distinct."""
    incoming = save(edges)
    existing = JoinSide(
        stored_adjacency.matching(JoinSide.of(incoming)), incoming.bytes
    )
    added = balanced_join(JoinSide.of(incoming), existing, edges.columns, "anti")
    return JoinSide.of(save(added.withColumn("change", F.lit(1))))


def degree_changes(
    stored_degrees: View, changes: JoinSide, scope: Sequence[str] = ()
) -> MaterializedTable:
    """Return ``(*scope, id, old_degree, gained, new_degree)`` per endpoint of a changed edge."""
    keys = [*scope, "id"]
    endpoints = changes.frame.select(*scope, explode_endpoints(), "change")
    affected_keys = JoinSide(endpoints.select(*keys), 2 * changes.bytes)
    old_degree = F.coalesce(F.max("degree"), F.lit(0))
    return save(
        pooled(endpoints, stored_degrees.matching(affected_keys))
        .groupBy(*keys)
        .agg(
            old_degree.alias("old_degree"),
            F.count_if(F.col("change") > 0).alias("gained"),
            (old_degree + F.sum("change")).alias("new_degree"),
        )
    )


def triangle_changes(
    stored_adjacency: View,
    stored_degrees: View,
    changes: JoinSide,
    degrees: MaterializedTable,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Return ``(*scope, src, dst, via, change)`` for each triangle added (+1) or removed (-1).

    ``degrees`` is the result of :func:`degree_changes`. The search starts from the changed edges
    and runs on the union of the old and new graphs. Triangles with both an added and a removed
    edge exist in neither graph and are skipped. The rest are counted once, at the changed edge
    whose opposite vertex has the largest id.
    """
    edge_key = [*scope, "src", "dst"]
    vertex_key = [*scope, "id"]
    adjacency_changes = adjacency(changes.frame)
    removed = JoinSide(adjacency_changes.filter(F.col("change") < 0), 2 * changes.bytes)

    def get_union_adjacency(keys: JoinSide) -> DataFrame:
        existing = sparse_left_join(
            JoinSide(stored_adjacency.around(keys)), removed, edge_key
        )
        added = adjacency_changes.filter(F.col("change") > 0)
        return drop_loops(existing.fillna({"change": 0}).unionByName(added))

    unchanged = balanced_join(
        JoinSide(stored_degrees.whole()), JoinSide.of(degrees), vertex_key, "anti"
    )
    affected = degrees.frame.select(*vertex_key, F.col("old_degree") + F.col("gained"))
    union_graph = Graph.from_tables(
        get_union_adjacency, unchanged.union(affected), scope=scope
    )

    changed_pairs = JoinSide(drop_loops(changes.frame), changes.bytes)
    triangles = common_neighbors(
        union_graph, changed_pairs, JoinSide(affected, degrees.bytes)
    )
    for endpoint, opposite in (("src", "dst"), ("dst", "src")):
        other_change = F.col(f"{endpoint}_link.change")
        ranks_lower = (other_change == F.col("change")) & (
            F.col(opposite) < F.col("via")
        )
        triangles = triangles.filter((other_change == 0) | ranks_lower)
    return triangles.select(*edge_key, "via", "change")
