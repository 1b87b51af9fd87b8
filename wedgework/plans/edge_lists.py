"""Queries that clean, annotate, index and validate the edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wedgework.analytics import profiling
from wedgework.functions.fields import comma_separated
from wedgework.jobs import renumbering
from wedgework.operators import degrees, edges, neighbors
from wedgework.operators.forward_index import ForwardIndex
from wedgework.plans.inputs import (
    FOLLOW_GRAPH_CTE,
    FOLLOW_GRAPH_WITH_LOOPS_CTE,
    build_parsed_fields_sql,
    follow_arcs,
    load_follow_graph,
)
from wedgework.sources.edge_text import DEGREE_EDGE_FIELDS, parse_valid_lines
from wedgework.sources.scratch import new_scratch_path
from wedgework.sources.tables import read_table


def symmetric_arcs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each arc with non-null endpoints in both directions, keeping duplicates."""
    return edges.symmetrize(follow_arcs(spark, data_dir))


SYMMETRIC_ARCS_SQL = """
WITH complete AS (SELECT src, dst FROM follow_arcs WHERE src IS NOT NULL AND dst IS NOT NULL)
SELECT src, dst FROM complete UNION ALL SELECT dst, src FROM complete
"""


def canonical_arcs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each arc with non-null endpoints, smaller id first, keeping duplicates."""
    return edges.canonicalize(follow_arcs(spark, data_dir))


CANONICAL_ARCS_SQL = """
SELECT least(src, dst) AS src, greatest(src, dst) AS dst
FROM follow_arcs f WHERE f.src IS NOT NULL AND f.dst IS NOT NULL
"""


def distinct_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct edge in both directions, and each self-loop once."""
    return edges.adjacency(edges.dedup_edges(canonical_arcs(spark, data_dir)))


DISTINCT_ADJACENCY_SQL = f"{FOLLOW_GRAPH_WITH_LOOPS_CTE} SELECT * FROM adjacency"


def canonical_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate arcs into undirected edges, each with its row count and a reciprocity flag."""
    return edges.canonical_edges(follow_arcs(spark, data_dir))


CANONICAL_EDGES_SQL = """
SELECT least(f.src, f.dst) AS src, greatest(f.src, f.dst) AS dst,
       count(*) AS arc_rows, count(DISTINCT f.src) = 2 AS mutual
FROM follow_arcs f WHERE f.src IS NOT NULL AND f.dst IS NOT NULL GROUP BY 1, 2
"""


def vertex_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct neighbours of each vertex; a self-loop adds 1."""
    return degrees.degrees(distinct_adjacency(spark, data_dir))


VERTEX_DEGREES_SQL = f"{FOLLOW_GRAPH_WITH_LOOPS_CTE} SELECT * FROM degrees"


def adjacency_with_src_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each edge in both directions, with the degree of the source vertex."""
    graph = load_follow_graph(spark, data_dir, keep_loops=True)
    return degrees.with_degree(graph.adjacency(), graph.vertices, "src")


ADJACENCY_WITH_SRC_DEGREE_SQL = f"""{FOLLOW_GRAPH_WITH_LOOPS_CTE}
SELECT src, dst, src_degree FROM annotated
"""


def adjacency_with_dst_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each edge in both directions, with the degree of the destination vertex."""
    graph = load_follow_graph(spark, data_dir, keep_loops=True)
    return degrees.with_degree(graph.adjacency(), graph.vertices, "dst")


ADJACENCY_WITH_DST_DEGREE_SQL = f"""{FOLLOW_GRAPH_WITH_LOOPS_CTE}
SELECT src, dst, dst_degree FROM annotated
"""


def degree_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each edge in both directions, with the degrees of both endpoints."""
    return degrees.degree_edges(follow_arcs(spark, data_dir))


DEGREE_EDGES_SQL = f"{FOLLOW_GRAPH_WITH_LOOPS_CTE} SELECT * FROM annotated"


def oriented_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orient each edge from its lower-degree to its higher-degree endpoint, breaking ties by id."""
    return (
        load_follow_graph(spark, data_dir, keep_loops=True)
        .oriented()
        .select(*DEGREE_EDGE_FIELDS)
    )


ORIENTED_EDGES_SQL = f"{FOLLOW_GRAPH_WITH_LOOPS_CTE} SELECT * FROM oriented"


def neighbor_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vertex's sorted neighbours as comma-separated strings, in pages of 1,000."""
    pages = neighbors.neighbor_sets(
        load_follow_graph(spark, data_dir, keep_loops=True), page_size=1000
    )
    return pages.withColumn("neighbors", comma_separated("neighbors"))


NEIGHBOR_PAGES_SQL = f"""{FOLLOW_GRAPH_WITH_LOOPS_CTE}
SELECT src AS id, (place - 1) // 1000 AS page_no, string_agg(dst, ',' ORDER BY dst) AS neighbors
FROM (SELECT *, row_number() OVER (PARTITION BY src ORDER BY dst) AS place FROM adjacency)
GROUP BY 1, 2
"""


def higher_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vertex's neighbours of higher degree rank as a sorted, comma-separated string.

    Vertices with no higher-ranked neighbours are omitted.
    """
    index = ForwardIndex.in_degree_order(
        load_follow_graph(spark, data_dir, keep_loops=True)
    )
    return index.frame.select(
        "id",
        F.size("neighbors").cast("long").alias("out_degree"),
        comma_separated(F.sort_array("neighbors")).alias("neighbors"),
    )


HIGHER_NEIGHBORS_SQL = f"""{FOLLOW_GRAPH_WITH_LOOPS_CTE}
SELECT src AS id, count(*) AS out_degree, string_agg(dst, ',' ORDER BY dst) AS neighbors
FROM oriented GROUP BY src
"""


def dense_vertex_ids(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write contiguous degree-ordered vertex ids and the renumbered edges, and return the edges."""
    output_dir = output_dir or new_scratch_path(spark, "renumbered")
    renumbering.renumber_graph(
        load_follow_graph(spark, data_dir, keep_loops=True), output_dir
    )
    return spark.read.parquet(f"{output_dir}/{renumbering.EDGES_DIR}")


DENSE_VERTEX_IDS_SQL = f"""{FOLLOW_GRAPH_WITH_LOOPS_CTE},
numbers AS (SELECT id, row_number() OVER (ORDER BY degree, id) - 1 AS dense FROM degrees)
SELECT src, dst, s.dense AS dense_src, d.dense AS dense_dst
FROM adjacency JOIN numbers s ON s.id = src JOIN numbers d ON d.id = dst WHERE src <= dst
"""


def edge_list_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls, self-loops, duplicates, mutual pairs, ids outside int32 and unknown accounts."""
    known_ids = read_table(spark, data_dir, "accounts").select(
        F.col("account_id").alias("id")
    )
    return profiling.edge_list_profile(follow_arcs(spark, data_dir), known_ids)


EDGE_LIST_PROFILE_SQL = f"""{FOLLOW_GRAPH_CTE}
SELECT count(*) AS total_rows,
       count(*) FILTER (src IS NULL OR dst IS NULL) AS null_rows,
       count(*) FILTER (src = dst) AS loop_rows,
       count(*) FILTER (src <> dst) - (SELECT count(*) FROM arcs) AS repeat_rows,
       (SELECT count(*) FROM arcs) AS arcs,
       (SELECT count(*) // 2 FROM arcs x JOIN arcs y ON x.src = y.dst AND x.dst = y.src)
           AS mutual_pairs,
       (SELECT count(*) FROM edges) AS edges,
       (SELECT count(*) FROM degrees) AS vertices,
       (SELECT count(*) FROM degrees WHERE try_cast(id AS INTEGER) IS NULL) AS wide_vertices,
       (SELECT count(*) FROM degrees ANTI JOIN accounts ON account_id = id) AS unknown_vertices
FROM follow_arcs
"""


def orientation_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the wedge count and highest out-degree vertex under id and degree ordering."""
    return profiling.orientation_cost(
        load_follow_graph(spark, data_dir, keep_loops=True)
    )


ORIENTATION_COST_SQL = f"""{FOLLOW_GRAPH_WITH_LOOPS_CTE},
fans AS (
    SELECT 'id' AS ordering, src, count(*) AS k FROM edges GROUP BY src
    UNION ALL SELECT 'degree', src, count(*) FROM oriented GROUP BY src)
SELECT ordering, coalesce(sum(k), 0)::BIGINT AS edges,
       coalesce(sum(k * (k - 1) // 2), 0)::BIGINT AS wedges,
       coalesce(max(k), 0) AS max_out_degree, first(src ORDER BY k DESC, src) AS busiest_vertex
FROM (VALUES ('id'), ('degree')) orderings(ordering) LEFT JOIN fans USING (ordering)
GROUP BY ordering
"""


def supplied_degree_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vertices in ``degree_lines`` with conflicting degrees or missing reverse edges."""
    lines = read_table(spark, data_dir, "degree_lines")
    annotated_edges = parse_valid_lines(lines, DEGREE_EDGE_FIELDS, text="line_text")
    return profiling.audit_declared_degrees(annotated_edges)


SUPPLIED_DEGREE_AUDIT_SQL = f"""
WITH used AS (
    SELECT numbers[1] AS u, numbers[2] AS v, numbers[3] AS du, numbers[4] AS dv
    FROM {build_parsed_fields_sql("degree_lines")} WHERE list_count(numbers[1:4]) = 4),
one_way AS (SELECT u, v FROM used EXCEPT SELECT v, u FROM used),
facts AS (
    SELECT unnest([u, v]) AS id, unnest([du, dv]) AS stated FROM used
    UNION ALL SELECT unnest([u, v]), NULL FROM one_way)
SELECT id, min(stated) AS min_stated, max(stated) AS max_stated,
       count(*) FILTER (stated IS NULL) AS one_way_edges
FROM facts GROUP BY id HAVING min_stated < max_stated OR one_way_edges > 0
"""
