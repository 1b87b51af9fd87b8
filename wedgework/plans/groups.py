"""Connected components, dense subgraphs and community detection on the follow graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wedgework.analytics import cohesion, communities, partitioning, propagation
from wedgework.plans.inputs import (
    FOLLOW_GRAPH_CTE,
    load_follow_graph,
    build_connected_components_cte,
)


def connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vertex's connected component and that component's vertex and triangle counts."""
    return communities.connected_components(load_follow_graph(spark, data_dir))


CONNECTED_COMPONENTS_SQL = f"""{FOLLOW_GRAPH_CTE},
{build_connected_components_cte("reached", "FROM degrees", "FROM adjacency")}
SELECT id, label AS component, count(*) OVER whole AS component_vertices,
       (sum(triangles) OVER whole // 3)::BIGINT AS component_triangles
FROM reached JOIN vertex_counts USING (id) WINDOW whole AS (PARTITION BY label)
"""


def core_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vertex's core number; a value below 2 means it cannot be in a triangle."""
    return cohesion.core_numbers(load_follow_graph(spark, data_dir))


# Each iteration peels the lowest-degree vertices. A vertex's core number is the largest minimum
# degree of the remaining graph up to its removal.
CORE_NUMBERS_SQL = f"""{FOLLOW_GRAPH_CTE},
peeled(src, dst, k, stays) AS (
    SELECT src, dst, 0::BIGINT, true FROM adjacency
    UNION ALL
    SELECT src, dst, greatest(k, min(weaker) OVER ()), weaker > greatest(k, min(weaker) OVER ())
    FROM (SELECT *, least(count(*) OVER (PARTITION BY src), count(*) OVER (PARTITION BY dst))
                    AS weaker
          FROM peeled WHERE stays))
SELECT id, degree, max(k) AS core_number FROM degrees JOIN peeled ON src = id GROUP BY ALL
"""

_PEELED_TRIANGLES = f"""{FOLLOW_GRAPH_CTE},
peeled(a, b, c, src, dst, k, stays) AS (
    SELECT a, b, c, unnest([a, a, b]), unnest([b, c, c]), 0::BIGINT, true FROM triangle_list
    UNION ALL
    SELECT a, b, c, src, dst, greatest(k, min(support) OVER ()),
           min(support) OVER (PARTITION BY a, b, c) > greatest(k, min(support) OVER ())
    FROM (SELECT *, count(*) OVER (PARTITION BY src, dst) AS support FROM peeled WHERE stays))
"""


def four_truss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximal subgraph in which every edge belongs to at least two triangles."""
    return cohesion.k_truss(load_follow_graph(spark, data_dir), k=4)


FOUR_TRUSS_SQL = f"""{_PEELED_TRIANGLES}
SELECT src, dst, count(DISTINCT (a, b, c)) AS support FROM peeled WHERE k >= 2 GROUP BY src, dst
"""


def truss_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full truss decomposition and return each edge's truss number."""
    return cohesion.truss_numbers(load_follow_graph(spark, data_dir))


TRUSS_NUMBERS_SQL = f"""{_PEELED_TRIANGLES}
SELECT src, dst, coalesce(max(k), 0) + 2 AS truss_number
FROM edges LEFT JOIN peeled USING (src, dst) GROUP BY src, dst
"""


def triangle_densest_subgraph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find a subgraph with near-maximum triangles per vertex, such as a collusion ring."""
    return cohesion.triangle_densest_subgraph(load_follow_graph(spark, data_dir))


def triangle_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect overlapping communities by connecting triangles that share an edge."""
    return communities.triangle_communities(load_follow_graph(spark, data_dir))


TRIANGLE_COMMUNITIES_SQL = f"""{FOLLOW_GRAPH_CTE},
sides AS (SELECT a, b, c, unnest([[a, b], [a, c], [b, c]]) AS id FROM triangle_list),
links AS MATERIALIZED (SELECT x.id AS src, y.id AS dst FROM sides x JOIN sides y USING (a, b, c)),
{build_connected_components_cte("reached", "SELECT DISTINCT id FROM sides", "FROM links")}
SELECT id[1] AS src, id[2] AS dst, label[1] AS community_src, label[2] AS community_dst,
       count(*) OVER (PARTITION BY label) AS community_edges
FROM reached
"""


def structural_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster vertices by neighbourhood similarity (SCAN) and identify bridges and outliers."""
    graph = load_follow_graph(spark, data_dir)
    return communities.structural_clusters(graph, min_similarity=0.5, min_similar=3)


STRUCTURAL_CLUSTERS_SQL = f"""{FOLLOW_GRAPH_CTE},
alike AS (
    SELECT src, dst FROM ties JOIN annotated USING (src, dst)
    WHERE 4 * (support + 2) * (support + 2) >= (src_degree + 1) * (dst_degree + 1)),
core_ids AS (SELECT src AS id FROM alike GROUP BY src HAVING count(*) >= 3),
{build_connected_components_cte("cores", "FROM core_ids", "FROM alike")},
members AS (
    SELECT id, 'core' AS kind, label FROM cores
    UNION ALL
    SELECT src, 'border', min(label) FROM alike JOIN cores ON id = dst
    WHERE src NOT IN (SELECT id FROM cores) GROUP BY src),
nearby AS (
    SELECT src AS id, count(DISTINCT label) AS clusters
    FROM adjacency LEFT JOIN members ON members.id = dst GROUP BY src)
SELECT id, coalesce(kind, if(clusters >= 2, 'bridge', 'outlier')) AS kind, label AS cluster_id
FROM nearby LEFT JOIN members USING (id)
"""


def ego_circles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the connected components (social circles) among each vertex's neighbours."""
    return communities.ego_circles(load_follow_graph(spark, data_dir))


EGO_CIRCLES_SQL = f"""{FOLLOW_GRAPH_CTE},
links AS MATERIALIZED (
    SELECT [id, c.src] AS src, [id, c.dst] AS dst FROM corners c
    UNION ALL SELECT [id, dst], [id, src] FROM corners),
{build_connected_components_cte("reached", "SELECT [src, dst] AS id FROM adjacency", "FROM links")}
SELECT label[1] AS id, sum(size)::BIGINT AS degree, count(*) AS circles, max(size) AS largest_circle
FROM (SELECT label, count(*) AS size FROM reached GROUP BY label) GROUP BY 1
"""


def triangle_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run 20 iterations of PageRank with edges weighted by triangle count."""
    return propagation.triangle_pagerank(
        load_follow_graph(spark, data_dir), iterations=20, damping=0.85
    )


TRIANGLE_PAGERANK_SQL = f"""{FOLLOW_GRAPH_CTE},
shares AS MATERIALIZED (
    SELECT src, dst, support / sum(support) OVER (PARTITION BY src) AS share
    FROM ties WHERE support > 0),
scores(step, n, id, score) AS (
    SELECT 0, count(*) OVER (), id, 1 / count(*) OVER () FROM vertex_counts WHERE triangles > 0
    UNION ALL
    SELECT step + 1, n, dst, 0.15 / n + 0.85 * sum(score * share)
    FROM scores JOIN shares ON src = id WHERE step < 20 GROUP BY step, n, dst)
SELECT id, score FROM scores WHERE step = 20
"""


def triangle_label_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each vertex to one community using 10 iterations of label propagation."""
    return propagation.triangle_label_propagation(
        load_follow_graph(spark, data_dir), iterations=10
    )


TRIANGLE_LABEL_PROPAGATION_SQL = f"""{FOLLOW_GRAPH_CTE},
voters AS MATERIALIZED (FROM ties),
spread(step, id, label) AS (
    SELECT 0, id, id FROM degrees
    UNION ALL
    SELECT step + 1, dst, first(label ORDER BY votes DESC, label)
    FROM (SELECT step, dst, label, sum(1 + support) AS votes
          FROM spread JOIN voters ON src = id WHERE step < 10 GROUP BY ALL)
    GROUP BY step, dst)
SELECT id, label AS community, count(*) OVER (PARTITION BY label) AS community_size
FROM spread WHERE step = 10
"""


def triangle_cut_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition the vertices into eight balanced shards so that few triangles span shards.

    Return each vertex's shard and its number of cut triangles.
    """
    graph = load_follow_graph(spark, data_dir)
    return partitioning.triangles_cut(
        graph, partitioning.triangle_cut_partition(graph, shards=8)
    )
