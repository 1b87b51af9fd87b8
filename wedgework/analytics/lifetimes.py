"""Validity intervals (spans) of edges and triangles, from a crawl snapshot and its change feed.

A span is the half-open interval ``[formed_at, broken_at)``. ``formed_at`` is null if the span
predates all events, and ``broken_at`` is null if it never ends. Events with the same timestamp are
applied atomically, so consecutive spans always have a gap between them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wedgework.functions.numbers import integer_divide
from wedgework.functions.rows import pooled, explode_rows
from wedgework.operators.changes import filter_valid_events
from wedgework.operators.edges import (
    adjacency,
    canonicalize,
    drop_loops,
    merge_directions,
)
from wedgework.operators.forward_index import ForwardIndex
from wedgework.operators.graph import Graph
from wedgework.operators.ranking import running_sum, with_position
from wedgework.operators.skew import KeySizes, JoinSide, balanced_join, lookup
from wedgework.sources.scratch import save

_EDGE = ["src", "dst"]
_TRIANGLE = ["id_a", "id_b", "id_c"]

# An edge's history is encoded as one integer: 0 if it never changed,
# 4 * timestamp_micros + change_type if it changed once, and null if it changed more than once.
_FORMED, _BROKEN = 1, 2


def edge_spans(crawl: DataFrame, events: DataFrame) -> DataFrame:
    """Return ``(src, dst, span_no, formed_at, broken_at)`` with ``src < dst``, numbered from 1.

    An edge is active while either of its arcs is. An arc's state comes from its latest event,
    ordered by time and then event id, or from the crawl before its first event.
    """
    arc_updates = save(
        drop_loops(filter_valid_events(events))
        .groupBy(*_EDGE, F.col("event_time").alias("instant"))
        .agg(F.max_by("present", "event_id").cast("int").alias("state"))
    ).frame
    update_counts = KeySizes.count(canonicalize(arc_updates), _EDGE).table
    snapshot_edges = save(
        balanced_join(
            JoinSide(merge_directions(drop_loops(crawl))),
            JoinSide.of(update_counts),
            _EDGE,
            "left",
        )
    ).frame
    initial_arcs = adjacency(snapshot_edges.dropna(subset="count")).filter(
        "src_follows"
    )
    states = arc_updates.union(initial_arcs.select(*_EDGE, F.lit(None), F.lit(1)))

    hot_keys = KeySizes.count(arc_updates, _EDGE).hot(_EDGE)
    ranked_states = save(with_position(states, _EDGE, ["instant"], hot=hot_keys)).frame
    previous_states = ranked_states.selectExpr(
        *_EDGE, "position + 1 AS position", "state AS before"
    )
    changes = ranked_states.join(
        previous_states.hint("merge"), [*_EDGE, "position"], "left"
    ).selectExpr(*_EDGE, "instant", "state - coalesce(before, 0) AS change")
    static_spans = snapshot_edges.filter(F.col("count").isNull()).selectExpr(
        *_EDGE, "1L AS span_no"
    )
    return _spans(canonicalize(changes), _EDGE, 1).unionByName(
        static_spans, allowMissingColumns=True
    )


def triangle_spans(spans: DataFrame) -> DataFrame:
    """Return ``(id_a, id_b, id_c, span_no, formed_at, broken_at)`` from stored :func:`edge_spans`.

    Triangles are enumerated once over all edges that were ever active. Most edges change at most
    once, so that change is carried through the enumeration as an edge attribute. Only the spans of
    the remaining edges are joined afterwards.
    """
    is_static = F.expr("formed_at IS NULL AND broken_at IS NULL")
    dynamic_spans = spans.filter(~is_static)
    history = F.expr(
        f"""if(count(*) > 1, NULL, max(CASE
        WHEN broken_at IS NULL THEN try_multiply(unix_micros(formed_at), 4) + {_FORMED}
        WHEN formed_at IS NULL THEN try_multiply(unix_micros(broken_at), 4) + {_BROKEN} END))"""
    )
    changed_edges = dynamic_spans.groupBy(*_EDGE).agg(history.alias("history"))
    changed_edges = save(changed_edges, eventful=F.count_if(F.col("history").isNull()))
    static_edges = spans.filter(is_static).selectExpr(*_EDGE, "0L AS history")
    union_graph = Graph.from_stored_edges(pooled(changed_edges.frame, static_edges))
    histories = [F.col(f"{edge}.history") for edge in ("ab", "ac", "bc")]

    def decode_timestamps(change_type: int) -> list[Column]:
        return [
            F.when(code.bitwiseAND(3) == change_type, F.shiftright(code, 2))
            for code in histories
        ]

    sorted_ids = F.sort_array(F.array("a", "b", "c"))
    triangles = save(
        ForwardIndex.of(union_graph, ["history"])
        .triangles()
        .select(
            *(sorted_ids[i].alias(name) for i, name in enumerate(_TRIANGLE)),
            sum(code.isNotNull().cast("int") for code in histories).alias("known"),
            F.timestamp_micros(F.greatest(*decode_timestamps(_FORMED))).alias(
                "formed_at"
            ),
            F.timestamp_micros(F.least(*decode_timestamps(_BROKEN))).alias("broken_at"),
        )
    ).frame.filter("(formed_at >= broken_at) IS NOT TRUE")
    decoded_spans = (
        triangles.filter("known = 3").drop("known").withColumn("span_no", F.expr("1L"))
    )

    def explode_changes(edge_count: Column) -> Column:
        return explode_rows(
            ["instant", "change"],
            [("formed_at", edge_count), ("broken_at", -edge_count)],
        )

    unresolved_triangles = triangles.filter("known < 3")
    triangle_edges = explode_rows(
        _EDGE, [("id_a", "id_b"), ("id_a", "id_c"), ("id_b", "id_c")]
    )
    multi_change_edges = changed_edges.frame.filter("history IS NULL").select(*_EDGE)
    multi_change_spans = lookup(
        dynamic_spans,
        JoinSide.at_most(multi_change_edges, changed_edges.metrics["eventful"]),
        _EDGE,
        "semi",
    )
    left_side = JoinSide(
        unresolved_triangles.select(*_TRIANGLE, triangle_edges), hot="count"
    )
    joined = balanced_join(
        left_side, JoinSide.of(save(multi_change_spans), "count"), _EDGE
    )
    # A triangle's edges with an encoded history share one span, weighted by their count.
    changes = unresolved_triangles.select(*_TRIANGLE, explode_changes(F.col("known")))
    changes = changes.union(joined.select(*_TRIANGLE, explode_changes(F.lit(1))))
    reconstructed_spans = _spans(
        changes.filter("change > 0 OR instant IS NOT NULL"), _TRIANGLE, 3
    )
    return reconstructed_spans.unionByName(decoded_spans)


def _spans(changes: DataFrame, keys: Sequence[str], threshold: int) -> DataFrame:
    """Return the spans in which a key's running sum of changes is at least ``threshold``.

    Null timestamps sort first.
    """
    net_changes = changes.groupBy(*keys, "instant").agg(F.sum("change").alias("change"))
    net_changes = save(net_changes.filter("change != 0")).frame
    hot_keys = KeySizes.count(net_changes, keys).hot(keys)
    running_totals = running_sum(
        net_changes, keys, ["instant"], F.col("change"), name="level", hot=hot_keys
    )
    is_active = F.col("level") >= threshold
    transitions = running_totals.filter(
        is_active != (F.col("level") - F.col("change") >= threshold)
    )

    def max_timestamp_if(condition: Column) -> Column:
        return F.max(F.when(condition, F.col("instant")))

    return (
        with_position(transitions, keys, ["instant"], hot=hot_keys)
        .groupBy(*keys, (integer_divide("position", 2) + 1).alias("span_no"))
        .agg(
            max_timestamp_if(is_active).alias("formed_at"),
            max_timestamp_if(~is_active).alias("broken_at"),
        )
    )
