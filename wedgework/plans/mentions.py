"""Triangle analytics on the mention graph."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from wedgework.analytics import mentions
from wedgework.analytics.clustering import graph_size
from wedgework.analytics.temporal_cycles import temporal_cycles
from wedgework.operators.graph import Graph
from wedgework.plans.inputs import build_graph_cte
from wedgework.sources.tables import read_table

_CLEANED = """
SELECT DISTINCT mention_id, sent_at,
       lower(trim(src_handle, ' ')) AS src, lower(trim(dst_handle, ' ')) AS dst
FROM mentions WHERE src <> '' AND dst <> '' AND src <> dst
"""
_MENTION_GRAPH = f"""{build_graph_cte(_CLEANED)},
weights AS (
    SELECT src, dst, count(*) AS weight
    FROM (SELECT src, dst FROM ({_CLEANED}) UNION ALL SELECT dst, src FROM ({_CLEANED}))
    GROUP BY ALL)
"""


def _load_mention_graph(spark: SparkSession, data_dir: str) -> Graph:
    return mentions.mention_graph(read_table(spark, data_dir, "mentions"))


def named_graph_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the vertices, edges and triangles of the mention graph, keyed by account handle."""
    return graph_size(_load_mention_graph(spark, data_dir))


NAMED_GRAPH_TRIANGLES_SQL = f"""{_MENTION_GRAPH}
SELECT (SELECT count(*) FROM degrees) AS vertices, (SELECT count(*) FROM edges) AS edges,
       (SELECT count(*) FROM triangle_list) AS triangles
"""


def heaviest_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 triangles by minimum edge weight (mention count), then total weight."""
    top_triangles = mentions.heaviest_triangles(
        _load_mention_graph(spark, data_dir), limit=100
    )
    return top_triangles.withColumnsRenamed(
        {f"id_{vertex}": f"handle_{vertex}" for vertex in "abc"}
    )


HEAVIEST_TRIANGLES_SQL = f"""{_MENTION_GRAPH}
SELECT row_number() OVER (ORDER BY min_weight DESC, total_weight DESC, a, b, c) AS place,
       a AS handle_a, b AS handle_b, c AS handle_c, min_weight, total_weight
FROM (
    SELECT a, b, c, min(weight) AS min_weight, sum(weight)::BIGINT AS total_weight
    FROM (SELECT *, unnest([a, a, b]) AS src, unnest([b, c, c]) AS dst FROM triangle_list)
         JOIN weights USING (src, dst)
    GROUP BY a, b, c)
QUALIFY place <= 100
"""


def weighted_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's clustering coefficient, weighted by mention count."""
    clustering = mentions.weighted_clustering(_load_mention_graph(spark, data_dir))
    return clustering.withColumnRenamed("id", "handle")


WEIGHTED_CLUSTERING_SQL = f"""{_MENTION_GRAPH},
strengths AS (SELECT src AS id, sum(weight)::BIGINT AS strength FROM weights GROUP BY src),
backed AS (
    SELECT src AS id, sum(weight) AS weight
    FROM (SELECT id AS src, unnest([c.src, c.dst]) AS dst FROM corners c)
         JOIN weights USING (src, dst)
    GROUP BY src)
SELECT id AS handle, degree, strength, triangles,
       coalesce(weight / (strength * (degree - 1)), 0) AS weighted_clustering
FROM vertex_counts JOIN strengths USING (id) LEFT JOIN backed USING (id)
"""


def mention_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the time-ordered mention cycles completed within an hour for each account triple."""
    cleaned_mentions = mentions.clean_mentions(read_table(spark, data_dir, "mentions"))
    cycles = temporal_cycles(cleaned_mentions, "sent_at", span=timedelta(hours=1))
    return cycles.toDF("handle_a", "handle_b", "handle_c", "cycles")


MENTION_CYCLES_SQL = f"""
WITH cleaned AS ({_CLEANED})
SELECT x.src AS handle_a, y.src AS handle_b, z.src AS handle_c, count(*) AS cycles
FROM cleaned x JOIN cleaned y ON y.src = x.dst AND y.sent_at > x.sent_at
     JOIN cleaned z ON z.src = y.dst AND z.dst = x.src AND z.sent_at > y.sent_at
WHERE epoch_us(z.sent_at) - epoch_us(x.sent_at) <= 3600000000
GROUP BY ALL
"""
