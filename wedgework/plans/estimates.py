"""Approximate metrics and sampling queries on the follow graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wedgework.estimates import closure, distances, null_model, sampling, sketches
from wedgework.plans.inputs import follow_arcs, load_follow_graph
from wedgework.sources.files import HadoopPath
from wedgework.sources.scratch import new_scratch_path
from wedgework.sources.tables import read_table


def approx_triangle_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact edge count and a triangle count estimated by edge sampling."""
    return sampling.approx_triangle_count(load_follow_graph(spark, data_dir))


def approx_clustering_by_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the fraction of closed wedges in each degree bucket by sampling."""
    return sampling.approx_clustering_by_degree(load_follow_graph(spark, data_dir))


def approx_local_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each vertex's clustering coefficient from a bounded sample of neighbour pairs."""
    return sampling.approx_local_clustering(load_follow_graph(spark, data_dir))


def sample_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 1,000 triangles uniformly at random for inspection."""
    return sampling.sample_triangles(load_follow_graph(spark, data_dir), size=1000)


def approx_degrees(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a mergeable sketch of each vertex's neighbours and return the estimated degrees."""
    output_dir = output_dir or new_scratch_path(spark, "sketches")
    with HadoopPath(spark, output_dir).published() as staging_path:
        sketches.neighbor_sketches(follow_arcs(spark, data_dir)).write.parquet(
            str(staging_path)
        )
    return sketches.estimate_degrees(spark.read.parquet(output_dir))


def approx_heavy_hubs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ids that account for at least 0.1% of arc endpoints, to detect skew before counting."""
    return sketches.approx_heavy_hubs(follow_arcs(spark, data_dir), min_share=0.001)


def approx_two_hop_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of vertices within two hops of each vertex."""
    return sketches.approx_two_hop_reach(load_follow_graph(spark, data_dir))


def degrees_of_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cumulative distribution of hop distances between connected vertex pairs."""
    return distances.degrees_of_separation(load_follow_graph(spark, data_dir))


def triadic_closure_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the share of non-adjacent pairs linked by add events, by common-neighbour count."""
    add_events = read_table(spark, data_dir, "edge_events").filter("op = 'add'")
    return closure.closure_rates(load_follow_graph(spark, data_dir), add_events).drop(
        "standard_error"
    )


def triangle_null_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a degree-preserving random graph and return its edges.

    The triangle counts of the original and rewired graphs are also written.
    """
    output_dir = output_dir or new_scratch_path(spark, "rewired")
    null_model.compare_with_rewired(load_follow_graph(spark, data_dir), output_dir)
    return spark.read.parquet(f"{output_dir}/{null_model.EDGES_DIR}")
