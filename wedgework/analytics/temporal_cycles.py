"""Count temporal cycles: directed triangles whose edges occur in time order.

A vertex triple has three edges, each with its own events, and the data may be heavily skewed
towards one edge. To handle this, event triples and pairs are never enumerated, and the events on
a triple's busiest edge are not read for that triple. Given events at ``p < q <= p + span`` on the
other two edges, and the cumulative event count ``N(t)`` on the busiest edge, the cycle count is

    N(p - 1) - N(q - span - 1)    if the busiest edge is the first,
    N(q - 1) - N(p)               if it is the second,
    N(p + span) - N(q)            if it is the third.

Summed over all such pairs, each term depends on a single anchor event, multiplied by its number of
partner events, which is also a difference of two cumulative counts. Each event on the two lighter
edges therefore needs three cumulative count lookups, and the result is a sum of their products.
"""

from __future__ import annotations

from datetime import timedelta
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wedgework.functions.numbers import WIDE_INTEGER_TYPE
from wedgework.functions.rows import pooled, explode_rows
from wedgework.functions.times import to_micros
from wedgework.operators.edges import canonicalize
from wedgework.operators.forward_index import ForwardIndex
from wedgework.operators.graph import Graph
from wedgework.operators.ranking import running_sum
from wedgework.operators.skew import KeySizes, JoinSide, balanced_join
from wedgework.sources.scratch import save


def temporal_cycles(
    arcs: DataFrame, time_col: str, span: timedelta = timedelta(hours=1)
) -> DataFrame:
    """Return ``(a, b, c, cycles)``, counting the event sequences a -> b, b -> c, c -> a.

    Timestamps must be strictly increasing, with the third at most ``span`` after the first.
    ``arcs`` must have one row per event and no self-loops. Rows with a null timestamp are ignored.
    """
    span_micros = to_micros(span)
    grouped_arcs = arcs.dropna(subset=time_col).groupBy(
        "src", "dst", F.unix_micros(time_col).alias("at")
    )
    events = save(grouped_arcs.agg(F.count("*").alias("events")))
    light_edges = save(_quiet_legs(_routes(events.frame, span_micros), span_micros))
    anchors = balanced_join(
        JoinSide.of(events, "count"), JoinSide.of(light_edges, "count"), ["src", "dst"]
    )

    anchor_cols = ["route", "sign", "anchor_at", "anchor_events"]
    lookups = (
        anchors.withColumnsRenamed({"at": "anchor_at", "events": "anchor_events"})
        .select(*anchor_cols, F.inline("readings"))
        .select(
            *anchor_cols,
            "src",
            "dst",
            "role",
            (F.col("anchor_at") + F.col("offset")).alias("at"),
        )
    )
    timeline = save(pooled(events.frame, lookups)).frame
    cumulative_counts = running_sum(
        timeline,
        ["src", "dst"],
        # Events have a null role and sort first, so lookups at the same timestamp include them.
        ["at", "role", "route"],
        F.coalesce("events", F.lit(0)),
        name="so_far",
        hot=KeySizes.count(timeline, ["src", "dst"]).hot(["src", "dst"]),
    )

    def get_count(role: str) -> Column:
        return F.max(F.when(F.col("role") == role, F.col("so_far"))).cast(
            WIDE_INTEGER_TYPE
        )

    term = get_count("busiest") * (
        get_count("partners_until") - get_count("partners_after")
    )
    return (
        cumulative_counts.dropna(subset="role")
        .groupBy(*anchor_cols)
        .agg((term * F.col("sign") * F.col("anchor_events")).alias("term"))
        .groupBy(*(F.col("route")[i].alias(name) for i, name in enumerate("abc")))
        .agg(F.sum("term").cast("long").alias("cycles"))
        .filter(F.col("cycles") > 0)
    )


def _routes(events: DataFrame, span_micros: int) -> DataFrame:
    """Return ``(route, busiest)`` for ordered triples whose edge time ranges allow a cycle."""
    event_stats = F.expr("struct(count(*) AS size, min(at) AS first, max(at) AS last)")
    arc_stats = events.groupBy("src", "dst").agg(event_stats.alias("src_sent"))
    edges = (
        canonicalize(arc_stats.withColumn("dst_sent", F.lit(None)))
        .groupBy("src", "dst")
        .agg(F.max("src_sent").alias("src_sent"), F.max("dst_sent").alias("dst_sent"))
    )
    triangles = ForwardIndex.of(
        Graph.from_edges(edges), ["src_sent", "dst_sent"]
    ).triangles()

    def stats_col(src: str, dst: str) -> str:
        return f"{src}{dst}.src_sent" if src < dst else f"{dst}{src}.dst_sent"

    routes = [
        (F.array(x, y, z), stats_col(x, y), stats_col(y, z), stats_col(z, x))
        for x, y, z in permutations("abc")
    ]
    sizes = F.array("one.size", "two.size", "three.size")
    return (
        triangles.select(explode_rows(["route", "one", "two", "three"], routes))
        .filter("one.first < two.last AND two.first < three.last")
        .filter(F.col("three.first") <= F.col("one.last") + span_micros)
        .select(
            "route", (F.array_position(sizes, F.array_max(sizes)) - 1).alias("busiest")
        )
    )


def _quiet_legs(routes: DataFrame, span_micros: int) -> DataFrame:
    """Return ``(route, src, dst, sign, readings)``, the per-event lookups for each lighter edge."""

    def get_endpoints(edge: int) -> list[Column]:
        return [
            F.col("route")[edge].alias("src"),
            F.col("route")[(edge + 1) % 3].alias("dst"),
        ]

    def build_lookup(role: str, edge: int, offset: int) -> Column:
        offset_col = F.lit(offset).cast("long").alias("offset")
        return F.struct(*get_endpoints(edge), F.lit(role).alias("role"), offset_col)

    def build_term(busiest: int, anchor: int, sign: int, offset: int) -> Column:
        partner = 3 - busiest - anchor
        start_offset, end_offset = (
            (0, span_micros) if anchor < partner else (-span_micros - 1, -1)
        )
        lookups = F.array(
            build_lookup("busiest", busiest, offset),
            build_lookup("partners_after", partner, start_offset),
            build_lookup("partners_until", partner, end_offset),
        )
        return F.struct(
            *get_endpoints(anchor), F.lit(sign).alias("sign"), lookups.alias("readings")
        )

    # Select the formula from the module docstring according to which edge is busiest.
    terms = (
        F.when(
            F.col("busiest") == 0,
            F.array(build_term(0, 1, +1, -1), build_term(0, 2, -1, -span_micros - 1)),
        )
        .when(
            F.col("busiest") == 1,
            F.array(build_term(1, 2, +1, -1), build_term(1, 0, -1, 0)),
        )
        .otherwise(F.array(build_term(2, 0, +1, span_micros), build_term(2, 1, -1, 0)))
    )
    return routes.select("route", F.inline(terms))
