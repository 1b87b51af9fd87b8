"""Configuration model for estimating the triangles explained by the degree sequence alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wedgework.functions.numbers import integer_divide, total, uniform_hash
from wedgework.operators.edges import drop_loops
from wedgework.operators.forward_index import ForwardIndex
from wedgework.operators.graph import Graph
from wedgework.operators.ranking import with_sliced_position
from wedgework.operators.triangles import edge_triangles
from wedgework.sources.files import HadoopPath
from wedgework.sources.scratch import save

EDGES_DIR = "edges"
TOTALS_DIR = "totals"


def rewire(graph: Graph, seed: int = 0) -> DataFrame:
    """Match edge stubs uniformly at random, returning ``(src, dst, links)`` with ``src <= dst``.

    Degrees are preserved. Self-loops and parallel edges may occur; ``links`` is the multiplicity.
    """
    random_order = [uniform_hash(seed, "src", "dst"), "src", "dst"]
    # Each task holds its stubs twice: once for sorting and once for pairing.
    stubs = with_sliced_position(
        graph.adjacency(), 2 * 2 * graph.edge_count, random_order
    )
    pairs = stubs.groupBy(integer_divide("position", 2)).agg(F.min("src"), F.max("src"))
    return (
        pairs.toDF("pair", "src", "dst")
        .groupBy("src", "dst")
        .agg(F.count("*").alias("links"))
    )


def compare_with_rewired(graph: Graph, output_path: str, seed: int = 0) -> None:
    """Write two Parquet tables to a new directory, published only once both are complete.

    ``edges`` is the output of :func:`rewire` with each pair's ``support``. ``totals`` has one row,
    ``(triangles, rewired_triangles)``; the difference is the clustering not explained by degrees.
    """
    with HadoopPath(graph.spark, output_path).published() as staging_dir:
        rewired_edges = save(rewire(graph, seed)).frame
        self_loops = rewired_edges.filter("src = dst").withColumn(
            "support", F.lit(0).cast("long")
        )
        edges = edge_triangles(Graph.from_edges(drop_loops(rewired_edges)), ["links"])
        self_loops.unionByName(edges).write.parquet(str(staging_dir / EDGES_DIR))

        total_support = (
            graph.spark.read.parquet(str(staging_dir / EDGES_DIR))
            .agg(total("support"))
            .first()[0]
        )
        rewired_triangles = (
            F.lit(total_support // 3).cast("long").alias("rewired_triangles")
        )
        ForwardIndex.of(graph).count().select("*", rewired_triangles).write.parquet(
            str(staging_dir / TOTALS_DIR)
        )
