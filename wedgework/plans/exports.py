"""Text exports of follow graph results. Each query returns the lines it wrote."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wedgework.plans import counting, edge_lists
from wedgework.sources import edge_text
from wedgework.sources.scratch import new_scratch_path

DEGREE_LINE = "concat(src, chr(9), dst, ' ', src_degree, ' ', dst_degree) AS value"
LABELED_LINE = "concat('Result', chr(9), triangles) AS value"
BARE_LINE = "triangles::VARCHAR AS value"


def degree_edge_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each edge in both directions as ``src<tab>dst src_degree dst_degree``."""
    output_dir = output_dir or new_scratch_path(spark, "annotated")
    edge_text.write_degree_edges(edge_lists.degree_edges(spark, data_dir), output_dir)
    return spark.read.text(output_dir)


DEGREE_EDGE_LINES_SQL = f"SELECT {DEGREE_LINE} FROM ({edge_lists.DEGREE_EDGES_SQL})"


def labeled_total_line(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the triangle count as ``Result<tab>N``."""
    output_dir = output_dir or new_scratch_path(spark, "total")
    edge_text.write_count(
        counting.triangle_count_by_degree(spark, data_dir), output_dir
    )
    return spark.read.text(output_dir)


LABELED_TOTAL_LINE_SQL = (
    f"SELECT {LABELED_LINE} FROM ({counting.TRIANGLE_COUNT_BY_DEGREE_SQL})"
)


def bare_total_line(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the triangle count without a label."""
    output_dir = output_dir or new_scratch_path(spark, "total")
    edge_text.write_count(
        counting.triangle_count_by_id(spark, data_dir), output_dir, label=None
    )
    return spark.read.text(output_dir)


BARE_TOTAL_LINE_SQL = f"SELECT {BARE_LINE} FROM ({counting.TRIANGLE_COUNT_BY_ID_SQL})"
