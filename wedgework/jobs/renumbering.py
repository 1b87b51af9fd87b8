"""Map sparse 64-bit vertex ids to dense ids for tools that index arrays by vertex."""

from __future__ import annotations

from wedgework.analytics.degree_structure import dense_ids
from wedgework.operators.graph import Graph
from wedgework.sources.files import HadoopPath

MAPPING_DIR = "mapping"
EDGES_DIR = "edges"


def renumber_graph(graph: Graph, output_path: str) -> None:
    """Write two Parquet tables to a new directory, published only once both are complete.

    ``mapping`` is ``(id, dense_id)``, and ``edges`` is ``(src, dst, dense_src, dense_dst)``.
    """
    with HadoopPath(graph.spark, output_path).published() as staging_dir:
        mapping = dense_ids(graph)
        mapping.write.parquet(str(staging_dir / MAPPING_DIR))
        saved_mapping = graph.spark.read.schema(mapping.schema).parquet(
            str(staging_dir / MAPPING_DIR)
        )
        edges = graph.attach(graph.edges, saved_mapping, "src", "dst").selectExpr(
            "src", "dst", "src_dense_id AS dense_src", "dst_dense_id AS dense_dst"
        )
        edges.write.parquet(str(staging_dir / EDGES_DIR))
