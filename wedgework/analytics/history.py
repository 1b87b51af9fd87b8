"""Triangle growth and closure delays in graphs with timestamped edges."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wedgework.functions.numbers import integer_divide, total
from wedgework.functions.rows import pooled
from wedgework.functions.times import to_micros, micros_between, utc_date
from wedgework.operators.edges import canonicalize, drop_loops
from wedgework.operators.forward_index import ForwardIndex
from wedgework.operators.graph import Graph


def timestamped_graph(arcs: DataFrame, timestamp_col: str) -> Graph:
    """Build a graph in which ``since`` is the timestamp of each edge's earliest arc.

    Self-loops and arcs with a null timestamp are dropped.
    """
    edges = canonicalize(drop_loops(arcs).dropna(subset=timestamp_col))
    return Graph.from_edges(
        edges.groupBy("src", "dst").agg(F.min(timestamp_col).alias("since"))
    )


def triangle_growth(graph: Graph) -> DataFrame:
    """Return new and cumulative edge and triangle counts for a :func:`timestamped_graph`.

    The result has one row per UTC month with a new edge. A triangle takes the timestamp of its
    latest edge, so a single enumeration covers all months.
    """

    def count_by_day_with_month(df: DataFrame, count_col: str) -> DataFrame:
        daily_counts = df.groupBy(utc_date("since").alias("day")).count()
        return daily_counts.select(
            F.trunc("day", "month").alias("month_start"),
            F.col("count").alias(count_col),
        )

    closure_times = _triangle_edge_times(graph).select(
        F.array_max("times").alias("since")
    )
    monthly_counts = (
        pooled(
            count_by_day_with_month(graph.edges, "new_edges"),
            count_by_day_with_month(closure_times, "new_triangles"),
        )
        .groupBy("month_start")
        .agg(
            total("new_edges").alias("new_edges"),
            total("new_triangles").alias("new_triangles"),
        )
    )
    # An unpartitioned window is safe because there is only one row per month.
    cumulative_window = Window.orderBy("month_start")
    return monthly_counts.select(
        "*",
        F.sum("new_edges").over(cumulative_window).alias("total_edges"),
        F.sum("new_triangles").over(cumulative_window).alias("total_triangles"),
    )


def closure_delays(graph: Graph) -> DataFrame:
    """Return the wedge closure delay distribution as ``(delay_days, triangles, cumulative_share)``.

    The delay is the number of whole days between a triangle's second and third edges.
    """
    sorted_times = F.sort_array("times")
    delay = integer_divide(
        micros_between(sorted_times[1], sorted_times[2]), to_micros(timedelta(days=1))
    )
    delays = _triangle_edge_times(graph).select(delay.alias("delay_days"))
    delay_counts = delays.groupBy("delay_days").agg(F.count("*").alias("triangles"))
    # Unpartitioned windows are safe because there is only one row per day of delay.
    cumulative_window = Window.orderBy("delay_days")
    full_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    share = F.sum("triangles").over(cumulative_window) / F.sum("triangles").over(
        full_window
    )
    return delay_counts.withColumn("cumulative_share", share)


def _triangle_edge_times(graph: Graph) -> DataFrame:
    triangles = ForwardIndex.of(graph, ["since"]).triangles()
    return triangles.select(F.array("ab.since", "ac.since", "bc.since").alias("times"))
