"""Queries that enumerate and count wedges and triangles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wedgework.operators import triangles, wedges
from wedgework.plans.inputs import (
    FOLLOW_GRAPH_CTE,
    FOLLOW_GRAPH_WITH_LOOPS_CTE,
    follow_arcs,
    load_follow_graph,
)

_TOTAL = f"{FOLLOW_GRAPH_CTE} SELECT count(*) AS triangles FROM triangle_list"
_WITH_WEDGES = f"""{FOLLOW_GRAPH_WITH_LOOPS_CTE},
wedges AS (
    SELECT x.src AS apex, x.dst AS src, y.dst AS dst
    FROM oriented x JOIN oriented y ON x.src = y.src AND x.dst < y.dst)
"""


def triangle_count_by_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact triangle count of the follow graph using degree ordering."""
    return triangles.triangle_count(follow_arcs(spark, data_dir), order="degree")


TRIANGLE_COUNT_BY_DEGREE_SQL = _TOTAL


def triangle_count_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact triangle count of the follow graph using id ordering."""
    return triangles.triangle_count(follow_arcs(spark, data_dir), order="id")


TRIANGLE_COUNT_BY_ID_SQL = _TOTAL


def triangle_count_from_wedges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count triangles exactly by enumerating wedges and summing per-edge closed wedge counts."""
    graph = load_follow_graph(spark, data_dir)
    closed_wedges_df = wedges.close_wedges(wedges.wedges(graph.oriented()), graph)
    return wedges.total_triangles(
        wedges.closed_wedges_per_edge(closed_wedges_df, graph)
    )


TRIANGLE_COUNT_FROM_WEDGES_SQL = _TOTAL


def candidate_wedges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all pairs of each vertex's higher-ranked neighbours, whether adjacent or not."""
    return wedges.degree_ordered_wedges(
        load_follow_graph(spark, data_dir, keep_loops=True)
    )


CANDIDATE_WEDGES_SQL = f"{_WITH_WEDGES} SELECT * FROM wedges"


def closed_wedges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each triangle once, as the closed wedge at its lowest-ranked vertex."""
    return triangles.list_triangles(load_follow_graph(spark, data_dir, keep_loops=True))


CLOSED_WEDGES_SQL = (
    f"{_WITH_WEDGES} SELECT apex, src, dst FROM wedges JOIN edges USING (src, dst)"
)


def closed_wedges_per_edge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count triangles per edge, assigning each to the edge opposite its lowest-ranked vertex."""
    graph = load_follow_graph(spark, data_dir, keep_loops=True)
    return wedges.closed_wedges_per_edge(triangles.list_triangles(graph), graph)


CLOSED_WEDGES_PER_EDGE_SQL = f"""{_WITH_WEDGES}
SELECT src, dst, count(apex) AS closed_wedges
FROM edges LEFT JOIN wedges USING (src, dst) GROUP BY src, dst
"""
