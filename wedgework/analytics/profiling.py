"""Data quality checks and cost estimates to run before counting triangles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wedgework.functions.numbers import choose_two, total
from wedgework.functions.rows import explode_rows
from wedgework.operators.edges import (
    adjacency,
    canonicalize,
    drop_loops,
    merge_directions,
)
from wedgework.operators.graph import Graph, explode_endpoints
from wedgework.sources.scratch import save


def edge_list_profile(arcs: DataFrame, known_ids: DataFrame) -> DataFrame:
    """Return a one-row profile of raw arcs: nulls, self-loops, duplicates and cleaned graph size.

    ``known_ids`` is the vertex reference table ``(id)``. ``wide_vertices`` counts the vertices whose
    ids do not fit in a signed 32-bit integer.
    """
    is_loop = F.col("src") == F.col("dst")
    pairs = save(
        merge_directions(arcs),
        complete_rows=total("arc_rows"),
        loop_rows=total(F.when(is_loop, F.col("arc_rows"))),
        edges=F.count_if(~is_loop),
        mutual_pairs=F.count_if(F.col("src_follows") & F.col("dst_follows")),
    )
    metrics, total_rows = pairs.metrics, arcs.count()
    distinct_arcs = metrics["edges"] + metrics["mutual_pairs"]
    stats = {
        "total_rows": total_rows,
        "null_rows": total_rows - metrics["complete_rows"],
        "loop_rows": metrics["loop_rows"],
        "repeat_rows": metrics["complete_rows"] - metrics["loop_rows"] - distinct_arcs,
        "arcs": distinct_arcs,
        "mutual_pairs": metrics["mutual_pairs"],
        "edges": metrics["edges"],
    }
    vertices = (
        drop_loops(pairs.frame)
        .select(
            explode_endpoints(),
            F.lit(True).alias("linked"),
            F.lit(False).alias("known"),
        )
        .union(known_ids.select("id", F.lit(False), F.lit(True)))
        .groupBy("id")
        .agg(F.bool_or("linked").alias("linked"), F.bool_or("known").alias("known"))
        .filter("linked")
    )
    return vertices.agg(
        *(F.lit(value).cast("long").alias(name) for name, value in stats.items()),
        F.count("*").alias("vertices"),
        F.count_if(~F.col("id").between(-(2**31), 2**31 - 1)).alias("wide_vertices"),
        F.count_if(~F.col("known")).alias("unknown_vertices"),
    )


def orientation_cost(graph: Graph) -> DataFrame:
    """Count the wedges produced by id ordering and degree ordering without enumerating them.

    Returns one row per ordering: ``(ordering, edges, wedges, max_out_degree, busiest_vertex)``.
    """
    src_by_ordering = {"id": F.least("src", "dst"), "degree": F.col("src")}
    out_degrees = (
        graph.oriented()
        .select(
            explode_rows(
                ["ordering", "id"],
                [(F.lit(name), src) for name, src in src_by_ordering.items()],
            )
        )
        .groupBy("id")
        .agg(
            *(
                F.count_if(F.col("ordering") == name).alias(f"by_{name}")
                for name in src_by_ordering
            )
        )
    )

    def aggregate_cost(ordering: str) -> Column:
        out_degree = F.col(f"by_{ordering}")
        max_out_degree_id = F.min(F.when(out_degree > 0, F.struct(-out_degree, "id")))[
            "id"
        ]
        return F.struct(
            F.lit(ordering).alias("ordering"),
            total(out_degree).alias("edges"),
            total(choose_two(out_degree)).alias("wedges"),
            F.coalesce(F.max(out_degree), F.lit(0)).alias("max_out_degree"),
            max_out_degree_id.alias("busiest_vertex"),
        )

    return out_degrees.agg(
        F.array(*map(aggregate_cost, src_by_ordering)).alias("costs")
    ).select(F.inline("costs"))


def audit_declared_degrees(annotated_edges: DataFrame) -> DataFrame:
    """Find vertices that make degree-annotated edges unsafe for triangle counting.

    Returns ``(id, min_stated, max_stated, one_way_edges)`` for each vertex with conflicting
    declared degrees or an edge listed in only one direction. The result is empty for valid input.
    """
    flagged_edges = annotated_edges.selectExpr(
        "*", "true AS src_listed", "false AS dst_listed"
    )
    is_bidirectional = F.bool_or("src_listed") & F.bool_or("dst_listed")
    pairs = (
        canonicalize(flagged_edges)
        .groupBy("src", "dst")
        .agg(
            *(
                F.min(f"{endpoint}_degree").alias(f"{endpoint}_min")
                for endpoint in ("src", "dst")
            ),
            *(
                F.max(f"{endpoint}_degree").alias(f"{endpoint}_max")
                for endpoint in ("src", "dst")
            ),
            (~is_bidirectional & (F.col("src") != F.col("dst"))).alias("one_way"),
        )
    )
    return (
        adjacency(pairs)
        .groupBy(F.col("src").alias("id"))
        .agg(
            F.min(F.least("src_min", _when_self_loop("dst_min"))).alias("min_stated"),
            F.max(F.greatest("src_max", _when_self_loop("dst_max"))).alias(
                "max_stated"
            ),
            F.count_if("one_way").alias("one_way_edges"),
        )
        .filter(
            (F.col("min_stated") < F.col("max_stated")) | (F.col("one_way_edges") > 0)
        )
    )


def _when_self_loop(column: str) -> Column:
    """Return ``column`` for self-loops, where both degrees describe the same vertex, else null."""
    return F.when(F.col("src") == F.col("dst"), F.col(column))
