"""Models fitted on the crawled follow graph. Reusable models are saved to ``output_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wedgework.analytics.directed import directed_graph
from wedgework.learning import embeddings, power_laws, predictions, roles
from wedgework.plans.inputs import (
    FOLLOW_GRAPH_CTE,
    FOLLOW_GRAPH_WITH_LOOPS_CTE,
    follow_arcs,
    load_follow_graph,
)
from wedgework.sources.scratch import new_scratch_path
from wedgework.sources.tables import read_table


def spam_account_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each account's spam probability from its degree and triangle features."""
    return predictions.spam_account_scores(
        directed_graph(follow_arcs(spark, data_dir)),
        read_table(spark, data_dir, "spam_labels"),
        output_dir or new_scratch_path(spark, "spam-model"),
    )


def link_prediction(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each suggested follow's acceptance probability from common-neighbour features."""
    return predictions.link_prediction(
        directed_graph(follow_arcs(spark, data_dir)),
        read_table(spark, data_dir, "pair_labels"),
        output_dir or new_scratch_path(spark, "link-model"),
    )


def unfollow_prediction(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict the unfollow probability of each existing follow from its triangle support."""
    return predictions.unfollow_prediction(
        directed_graph(follow_arcs(spark, data_dir)),
        read_table(spark, data_dir, "edge_events"),
        output_dir or new_scratch_path(spark, "unfollow-model"),
    )


def vertex_roles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign each vertex one of six structural roles, and save each role's centroid and size."""
    output_dir = output_dir or new_scratch_path(spark, "roles")
    return roles.vertex_roles(load_follow_graph(spark, data_dir), output_dir, roles=6)


def triangle_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 32-dimensional embeddings in which vertices that share triangles are close."""
    return embeddings.triangle_embeddings(
        load_follow_graph(spark, data_dir), dimensions=32
    )


def triangle_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how far each vertex's triangle count deviates from that expected for its degree."""
    return power_laws.triangle_outliers(load_follow_graph(spark, data_dir))


TRIANGLE_OUTLIERS_SQL = f"""{FOLLOW_GRAPH_CTE},
points AS (SELECT *, ln(degree) AS x, ln(triangles) AS y FROM vertex_counts WHERE triangles > 0),
line AS (
    SELECT if(min(degree) < max(degree), regr_slope(y, x), 0) AS slope,
           avg(y) - slope * avg(x) AS intercept
    FROM points)
SELECT id, degree, triangles, exp(intercept + slope * x) AS expected_triangles,
       exp(abs(y - intercept - slope * x)) AS outlier_score
FROM points, line
"""


def degree_power_law_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a power law to the degree distribution's tail and report the KS distance per cutoff."""
    graph = load_follow_graph(spark, data_dir, keep_loops=True)
    return power_laws.degree_power_law_fit(graph, min_tail=50)


DEGREE_POWER_LAW_FIT_SQL = f"""{FOLLOW_GRAPH_WITH_LOOPS_CTE},
fits AS (
    SELECT cutoff, count(*) AS n, 1 + count(*) / sum(ln(degree / (cutoff - 0.5))) AS alpha
    FROM (SELECT DISTINCT degree AS cutoff FROM degrees) JOIN degrees ON degree >= cutoff
    GROUP BY cutoff)
SELECT c.cutoff, c.n AS tail_vertices, c.alpha,
       max(abs(d.n / c.n - ((d.cutoff - 0.5) / (c.cutoff - 0.5)) ** (1 - c.alpha))) AS ks_distance
FROM fits c JOIN fits d ON d.cutoff >= c.cutoff WHERE c.n >= 50 GROUP BY ALL
"""
