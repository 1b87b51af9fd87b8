"""Spark graph loaders and SQL common table expressions (CTEs) shared by the queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wedgework.operators.graph import Graph
from wedgework.sources.tables import read_table


def follow_arcs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw ``(src, dst)`` rows from the ``follow_arcs`` table."""
    return read_table(spark, data_dir, "follow_arcs").select("src", "dst")


def load_follow_graph(
    spark: SparkSession, data_dir: str, *, keep_loops: bool = False
) -> Graph:
    """Load the ``follow_arcs`` table as an undirected graph."""
    return Graph.from_arcs(follow_arcs(spark, data_dir), keep_loops=keep_loops)


def build_graph_cte(arcs_sql: str) -> str:
    """Build a WITH clause that defines an undirected graph from a query's ``(src, dst)`` rows."""
    return f"""
WITH RECURSIVE
arcs AS (SELECT DISTINCT src, dst FROM ({arcs_sql}) WHERE src IS NOT NULL AND dst IS NOT NULL),
adjacency AS (SELECT src, dst FROM arcs UNION SELECT dst, src FROM arcs),
edges AS (SELECT src, dst FROM adjacency WHERE src < dst),
degrees AS (SELECT src AS id, count(*) AS degree FROM adjacency GROUP BY src),
annotated AS (
    SELECT src, dst, s.degree AS src_degree, d.degree AS dst_degree
    FROM adjacency JOIN degrees s ON s.id = src JOIN degrees d ON d.id = dst),
oriented AS (SELECT * FROM annotated WHERE (src_degree, src) < (dst_degree, dst)),
triangle_list AS (
    SELECT x.src AS a, y.src AS b, y.dst AS c
    FROM edges x JOIN edges y ON y.src = x.dst
         SEMI JOIN edges z ON z.src = x.src AND z.dst = y.dst),
corners AS (
    SELECT a AS id, b AS src, c AS dst FROM triangle_list
    UNION ALL SELECT b, a, c FROM triangle_list
    UNION ALL SELECT c, a, b FROM triangle_list),
vertex_counts AS (
    SELECT id, degree, count(src) AS triangles,
           if(degree > 1, 2 * count(src) / (degree * (degree - 1)), 0) AS clustering
    FROM degrees LEFT JOIN corners USING (id) GROUP BY id, degree),
supports AS (
    SELECT src, dst, src_degree, dst_degree, count(id) AS support
    FROM annotated LEFT JOIN corners USING (src, dst) WHERE src < dst GROUP BY ALL),
ties AS (SELECT src, dst, support FROM supports UNION ALL SELECT dst, src, support FROM supports)
"""


FOLLOW_GRAPH_CTE = build_graph_cte("SELECT * FROM follow_arcs WHERE src <> dst")
FOLLOW_GRAPH_WITH_LOOPS_CTE = build_graph_cte("SELECT * FROM follow_arcs")


def build_parsed_fields_sql(table: str) -> str:
    """Build a subquery that splits text lines into ``fields`` and parses them into ``numbers``.

    Fields that are not valid 64-bit integers become NULL in ``numbers``.
    """
    return rf"""(
    SELECT *, [if(regexp_full_match(field, '[+-]?[0-9]+'), try_cast(field AS BIGINT), NULL)
               FOR field IN fields] AS numbers
    FROM (SELECT *, regexp_extract_all(coalesce(line_text, ''), '[^ \t\n\v\f\r]+') AS fields
          FROM {table}))"""


def build_connected_components_cte(
    cte_name: str, vertices_sql: str, edges_sql: str
) -> str:
    """Build a recursive ``(id, label)`` CTE that labels each vertex with its smallest reachable id.

    ``vertices_sql`` must return ``(id)``, and ``edges_sql`` must return ``(src, dst)`` in both
    directions.
    """
    return f"""
{cte_name}(id, label) USING KEY (id) AS (
    SELECT id, id FROM ({vertices_sql})
    UNION ALL
    SELECT link.dst, min(sender.label)
    FROM {cte_name} sender JOIN ({edges_sql}) link ON link.src = sender.id
         JOIN recurring.{cte_name} receiver ON receiver.id = link.dst
    WHERE sender.label < receiver.label GROUP BY link.dst)"""
