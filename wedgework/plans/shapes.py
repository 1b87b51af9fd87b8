"""Directed triads, motifs and cliques, and graphs built from order line items."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wedgework.analytics import baskets, cliques, directed, motifs
from wedgework.functions.fields import comma_separated
from wedgework.plans.inputs import (
    FOLLOW_GRAPH_CTE,
    follow_arcs,
    load_follow_graph,
    build_graph_cte,
)
from wedgework.sources.tables import read_table


def directed_triad_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the account triples in each of the 13 connected directed triad classes."""
    return directed.triad_census(directed.directed_graph(follow_arcs(spark, data_dir)))


DIRECTED_TRIAD_CENSUS_SQL = f"""{FOLLOW_GRAPH_CTE},
ways AS (
    SELECT src, dst, if(count(*) = 2, 'm', min(way)) AS way
    FROM (SELECT src, dst, 'o' AS way FROM arcs UNION ALL SELECT dst, src, 'i' FROM arcs)
    GROUP BY src, dst),
triples AS (
    SELECT x.way || y.way || coalesce(z.way, '-') AS pattern, count(*) AS seen
    FROM ways x JOIN ways y ON x.src = y.src AND x.dst <> y.dst
         LEFT JOIN ways z ON z.src = x.dst AND z.dst = y.dst
    GROUP BY 1)
SELECT triad_class, coalesce(seen, 0) // symmetries AS triads
FROM (VALUES ('021D', 'oo-', 2), ('021U', 'ii-', 2), ('021C', 'io-', 1), ('111D', 'mi-', 1),
             ('111U', 'mo-', 1), ('201', 'mm-', 2), ('030T', 'ooo', 1), ('030C', 'oio', 3),
             ('120D', 'oom', 2), ('120U', 'iim', 2), ('120C', 'iom', 1), ('210', 'mmo', 1),
             ('300', 'mmm', 6)) classes(triad_class, pattern, symmetries)
     LEFT JOIN triples USING (pattern)
"""


def directed_vertex_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's directed degrees and its triangle counts by role."""
    return directed.directed_vertex_triangles(
        directed.directed_graph(follow_arcs(spark, data_dir))
    )


DIRECTED_VERTEX_TRIANGLES_SQL = f"""{FOLLOW_GRAPH_CTE},
walks AS (SELECT x.src, x.dst AS via, y.dst FROM arcs x JOIN arcs y ON y.src = x.dst),
shortcuts AS (SELECT * FROM walks JOIN arcs USING (src, dst))
SELECT id,
       (SELECT count(*) FROM arcs WHERE dst = id) AS in_degree,
       (SELECT count(*) FROM arcs WHERE src = id) AS out_degree,
       (SELECT count(*) FROM walks WHERE src = id AND dst = src) AS mutual_degree,
       (SELECT count(*) FROM walks w JOIN arcs r ON r.src = w.dst AND r.dst = w.src
        WHERE w.src = id) AS cycles,
       (SELECT count(*) FROM shortcuts WHERE src = id) AS as_source,
       (SELECT count(*) FROM shortcuts WHERE via = id) AS as_middle,
       (SELECT count(*) FROM shortcuts WHERE dst = id) AS as_sink
FROM degrees
"""


def four_vertex_motifs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact counts of the six connected four-vertex motifs."""
    return motifs.four_vertex_motifs(load_follow_graph(spark, data_dir))


def maximal_cliques(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the maximal cliques with at least five accounts."""
    return cliques.maximal_cliques(
        load_follow_graph(spark, data_dir), min_size=5
    ).select(
        comma_separated("members").alias("members"),
        F.size("members").cast("long").alias("clique_size"),
    )


MAXIMAL_CLIQUES_SQL = f"""{FOLLOW_GRAPH_CTE},
higher AS (SELECT src AS id, list(dst) AS above FROM oriented GROUP BY src),
grown(ids, choices) AS (
    SELECT [id], above FROM higher
    UNION ALL
    SELECT list_sort(list_append(ids, id)), list_intersect(choices, coalesce(above, []))
    FROM (SELECT *, unnest(choices) AS id FROM grown) LEFT JOIN higher USING (id)),
maximal AS (
    SELECT ids FROM grown WHERE len(ids) >= 5
    EXCEPT SELECT [other FOR other IN ids IF other <> id]
    FROM (SELECT ids, unnest(ids) AS id FROM grown))
SELECT array_to_string(ids, ',') AS members, len(ids) AS clique_size FROM maximal
"""


def copurchase_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the vertices, edges and triangles of the part co-purchase graph."""
    line_items = read_table(spark, data_dir, "lineitem").selectExpr(
        "l_orderkey AS basket", "l_linenumber AS line", "l_partkey AS item"
    )
    return baskets.basket_graph_size(line_items)


_ORDERED_TOGETHER = """
SELECT x.l_partkey AS src, y.l_partkey AS dst FROM lineitem x JOIN lineitem y USING (l_orderkey)
WHERE x.l_linenumber < y.l_linenumber AND x.l_partkey <> y.l_partkey
"""
COPURCHASE_TRIANGLES_SQL = f"""{build_graph_cte(_ORDERED_TOGETHER)}
SELECT (SELECT count(*) FROM degrees) AS vertices, (SELECT count(*) FROM edges) AS edges,
       (SELECT count(*) FROM triangle_list) AS triangles
"""


def supplier_butterflies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each supplier's butterflies (4-cycles) in the bipartite supplier-part graph."""
    supplier_parts = read_table(spark, data_dir, "lineitem").select(
        "l_suppkey", "l_partkey"
    )
    counts = motifs.butterflies(supplier_parts.toDF("left", "right"))
    return counts.toDF("supplier_id", "parts", "butterflies")


SUPPLIER_BUTTERFLIES_SQL = """
WITH supplies AS (
    SELECT DISTINCT l_suppkey AS supplier_id, l_partkey AS part FROM lineitem
    WHERE l_suppkey IS NOT NULL AND l_partkey IS NOT NULL),
shared AS (
    SELECT x.supplier_id, x.supplier_id = y.supplier_id AS is_self, count(*) AS n
    FROM supplies x JOIN supplies y USING (part) GROUP BY x.supplier_id, y.supplier_id)
SELECT supplier_id, max(n) AS parts, sum(if(is_self, 0, n * (n - 1) // 2))::BIGINT AS butterflies
FROM shared GROUP BY supplier_id
"""
