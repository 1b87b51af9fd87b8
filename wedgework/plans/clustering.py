"""Clustering and tie strength queries on the follow graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wedgework.analytics import attributes, clustering, suggestions, ties
from wedgework.plans.inputs import FOLLOW_GRAPH_CTE, load_follow_graph
from wedgework.sources.tables import read_table


def graph_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the graph size, triangle count, transitivity and average clustering coefficient."""
    return clustering.graph_summary(load_follow_graph(spark, data_dir))


GRAPH_SUMMARY_SQL = f"""{FOLLOW_GRAPH_CTE}
SELECT count(*) AS vertices, (SELECT count(*) FROM edges) AS edges,
       coalesce(sum(degree * (degree - 1) // 2), 0)::BIGINT AS two_paths,
       (SELECT count(*) FROM triangle_list) AS triangles,
       if(two_paths > 0, sum(v.triangles) / two_paths, 0) AS transitivity,
       coalesce(avg(clustering), 0) AS average_clustering
FROM vertex_counts v
"""


def local_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the triangle count and local clustering coefficient of each vertex."""
    return clustering.local_clustering(load_follow_graph(spark, data_dir))


LOCAL_CLUSTERING_SQL = f"{FOLLOW_GRAPH_CTE} SELECT * FROM vertex_counts"


def clustering_by_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate clustering statistics by vertex degree."""
    return clustering.clustering_by_degree(load_follow_graph(spark, data_dir))


CLUSTERING_BY_DEGREE_SQL = f"""{FOLLOW_GRAPH_CTE}
SELECT degree, count(*) AS vertices, count(*) FILTER (triangles = 0) AS triangle_free,
       sum(triangles)::BIGINT AS triangle_corners, avg(clustering) AS mean_clustering
FROM vertex_counts WHERE degree >= 2 GROUP BY degree
"""


def top_triangle_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 accounts by triangle count, with their handles."""
    handles = read_table(spark, data_dir, "accounts").selectExpr(
        "account_id AS id", "handle"
    )
    return clustering.top_triangle_vertices(
        load_follow_graph(spark, data_dir), handles, limit=100
    )


TOP_TRIANGLE_ACCOUNTS_SQL = f"""{FOLLOW_GRAPH_CTE}
SELECT row_number() OVER (ORDER BY triangles DESC, id) AS place, id, handle, triangles,
       triangles / (SELECT count(*) FROM triangle_list) AS triangle_share
FROM vertex_counts LEFT JOIN accounts ON account_id = id WHERE triangles > 0 QUALIFY place <= 100
"""


def triangles_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count triangles for each combination of three account languages."""
    languages = read_table(spark, data_dir, "accounts").select("account_id", "lang")
    graph = load_follow_graph(spark, data_dir)
    counts = attributes.triangles_by_label(
        graph, languages.toDF("id", "label"), "unknown"
    )
    return counts.toDF("lang_a", "lang_b", "lang_c", "triangles")


TRIANGLES_BY_LANGUAGE_SQL = f"""{FOLLOW_GRAPH_CTE},
spoken AS (
    SELECT list_sort(list(coalesce(lang, 'unknown'))) AS langs
    FROM (SELECT *, unnest([a, b, c]) AS id FROM triangle_list)
         LEFT JOIN accounts ON account_id = id
    GROUP BY a, b, c)
SELECT langs[1] AS lang_a, langs[2] AS lang_b, langs[3] AS lang_c, count(*) AS triangles
FROM spoken GROUP BY ALL
"""


def flagged_ego_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ego network of each account flagged as spam."""
    flagged = read_table(spark, data_dir, "spam_labels").filter("is_spam")
    ego_ids = flagged.selectExpr("account_id AS id")
    return attributes.ego_networks(load_follow_graph(spark, data_dir), ego_ids)


FLAGGED_EGO_NETWORKS_SQL = f"""{FOLLOW_GRAPH_CTE}
SELECT * FROM (
    SELECT unnest([src, dst]) AS ego, src, dst, true AS touches_ego FROM edges
    UNION ALL SELECT id, src, dst, false FROM corners)
WHERE ego IN (SELECT account_id FROM spam_labels WHERE is_spam)
"""


def edge_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each edge's support (triangle count) and its endpoints' neighbourhood overlap."""
    return ties.edge_support(load_follow_graph(spark, data_dir))


EDGE_SUPPORT_SQL = f"""{FOLLOW_GRAPH_CTE}
SELECT src, dst, support,
       if(support > 0, support / (src_degree + dst_degree - 2 - support), 0) AS overlap
FROM supports
"""


def structural_holes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vertex's effective size and network constraint to identify brokers."""
    return ties.structural_holes(load_follow_graph(spark, data_dir))


STRUCTURAL_HOLES_SQL = f"""{FOLLOW_GRAPH_CTE},
indirect AS (
    SELECT unnest([src, dst]) AS id, coalesce(sum(1 / degree), 0) AS s
    FROM edges LEFT JOIN corners USING (src, dst) LEFT JOIN degrees USING (id) GROUP BY src, dst)
SELECT id, degree, degree - 2 * triangles / degree AS effective_size,
       sum(((1 + s) / degree) ** 2) AS network_constraint
FROM vertex_counts JOIN indirect USING (id) GROUP BY id, degree, triangles
"""


def triangle_backbone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sparsify the graph to its highest-support edges, keeping at least one per vertex."""
    return ties.triangle_backbone(load_follow_graph(spark, data_dir))


TRIANGLE_BACKBONE_SQL = f"""{FOLLOW_GRAPH_CTE},
picks AS (
    SELECT least(t.src, t.dst) AS src, greatest(t.src, t.dst) AS dst, support FROM ties t
    QUALIFY row_number() OVER (PARTITION BY t.src ORDER BY support DESC, t.dst)
            <= ceil(sqrt(count(*) OVER (PARTITION BY t.src))))
SELECT src, dst, support, count(*) AS picked_by FROM picks GROUP BY ALL
"""


def contact_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend up to five new contacts per vertex, ranked by weighted common-neighbour score."""
    graph = load_follow_graph(spark, data_dir)
    return suggestions.contact_suggestions(graph, min_score=200_000, per_vertex=5)


CONTACT_SUGGESTIONS_SQL = f"""{FOLLOW_GRAPH_CTE},
scores AS (
    SELECT x.dst AS src, y.dst AS dst, sum(1000000 // x.src_degree)::BIGINT AS score,
           count(*) AS common_neighbors
    FROM annotated x JOIN adjacency y ON x.src = y.src AND x.dst <> y.dst
    GROUP BY 1, 2 HAVING score >= 200000)
SELECT src AS id, row_number() OVER (PARTITION BY src ORDER BY score DESC, dst) AS place,
       dst AS candidate, score, common_neighbors
FROM scores ANTI JOIN adjacency USING (src, dst) QUALIFY place <= 5
"""
