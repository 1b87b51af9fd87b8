"""Degree statistics and hub analysis for the follow graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wedgework.analytics import degree_structure
from wedgework.plans.inputs import (
    FOLLOW_GRAPH_CTE,
    FOLLOW_GRAPH_WITH_LOOPS_CTE,
    load_follow_graph,
)


def degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vertex count, complementary CDF and mean neighbour degree for each degree."""
    return degree_structure.degree_distribution(
        load_follow_graph(spark, data_dir, keep_loops=True)
    )


DEGREE_DISTRIBUTION_SQL = f"""{FOLLOW_GRAPH_WITH_LOOPS_CTE}
SELECT src_degree AS degree, count(DISTINCT src) AS vertices,
       (SELECT avg((d.degree >= src_degree)::INTEGER) FROM degrees d) AS share_at_least,
       avg(dst_degree) AS mean_neighbor_degree
FROM annotated GROUP BY src_degree
"""


def degree_assortativity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation between the degrees of adjacent vertices."""
    return degree_structure.degree_assortativity(
        load_follow_graph(spark, data_dir, keep_loops=True)
    )


DEGREE_ASSORTATIVITY_SQL = f"""{FOLLOW_GRAPH_WITH_LOOPS_CTE}
SELECT count(*) AS pairs,
       if(min(src_degree) < max(src_degree), corr(src_degree, dst_degree), NULL) AS assortativity
FROM annotated
"""


def rich_club(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rich-club coefficient (hub subgraph density) at increasing degree thresholds."""
    return degree_structure.rich_club(load_follow_graph(spark, data_dir))


RICH_CLUB_SQL = f"""{FOLLOW_GRAPH_CTE},
clubs AS (
    SELECT 1::BIGINT << bits AS degree_above, id FROM range(62) powers(bits)
    JOIN degrees ON degree > 1::BIGINT << bits),
sizes AS (
    SELECT degree_above, count(*) AS vertices FROM clubs GROUP BY ALL HAVING vertices >= 2),
inner_edges AS (
    SELECT degree_above FROM (SELECT *, unnest([src, dst]) AS id FROM edges) JOIN clubs USING (id)
    GROUP BY degree_above, src, dst HAVING count(*) = 2),
inner_triangles AS (
    SELECT degree_above
    FROM (SELECT *, unnest([a, b, c]) AS id FROM triangle_list) JOIN clubs USING (id)
    GROUP BY degree_above, a, b, c HAVING count(*) = 3)
SELECT *, 2 * edges / (vertices * (vertices - 1)) AS density FROM (
    SELECT degree_above, vertices,
           (SELECT count(*) FROM inner_edges WHERE degree_above = s.degree_above) AS edges,
           (SELECT count(*) FROM inner_triangles WHERE degree_above = s.degree_above) AS triangles
    FROM sizes s)
"""


def hub_removal_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the edges and triangles left after removing the top 0, 1, 10, 100 and 1,000 hubs."""
    return degree_structure.hub_removal_impact(
        load_follow_graph(spark, data_dir), (0, 1, 10, 100, 1000)
    )


HUB_REMOVAL_IMPACT_SQL = f"""{FOLLOW_GRAPH_CTE},
removals AS (
    SELECT n::BIGINT AS hubs_removed,
           (SELECT list(id ORDER BY degree DESC, id) FROM degrees)[1:n] AS gone
    FROM unnest([0, 1, 10, 100, 1000]) steps(n))
SELECT hubs_removed,
       (SELECT count(*) FROM edges WHERE NOT (src IN gone OR dst IN gone)) AS edges,
       (SELECT count(*) FROM triangle_list WHERE NOT (a IN gone OR b IN gone OR c IN gone))
           AS triangles
FROM removals
"""
