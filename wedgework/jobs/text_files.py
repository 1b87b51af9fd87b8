"""Jobs that convert edge-list text files into degree-annotated files and triangle counts.

Every job fails on an existing output or a malformed number, and marks its output as complete only
after it is fully written. An interrupted job can be rerun with the same arguments.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from wedgework.operators.degrees import degree_edges
from wedgework.operators.triangles import count_by_stated_degrees, triangle_count
from wedgework.sources import text_folders
from wedgework.sources.edge_text import (
    format_degree_edges,
    read_degree_edges,
    read_edges,
    write_count,
)
from wedgework.sources.files import HadoopPath
from wedgework.sources.scratch import save


def annotate_degrees(spark: SparkSession, input_path: str, output_path: str) -> None:
    """Deduplicate the raw edges and write each in both directions, with its endpoint degrees."""

    def write(staging_path: HadoopPath) -> None:
        annotated = degree_edges(read_edges(spark, input_path))
        text_folders.write_lines(format_degree_edges(annotated), staging_path)

    fingerprint = text_folders.fingerprint_input(spark, input_path)
    text_folders.publish(HadoopPath(spark, output_path), write, fingerprint)


def count_annotated(spark: SparkSession, input_path: str, output_path: str) -> None:
    """Write the labelled triangle count for any annotated files, using their degrees as given."""
    text_folders.require_path_available(HadoopPath(spark, output_path))
    text_folders.require_complete(HadoopPath(spark, input_path))
    write_count(
        count_by_stated_degrees(read_degree_edges(spark, input_path)), output_path
    )


def count_in_two_stages(
    spark: SparkSession, input_path: str, handover_path: str, output_path: str
) -> None:
    """Run :func:`annotate_degrees` into ``handover_path``, then write its labelled triangle count.

    If a previous run completed the intermediate output and no input file has since been added,
    removed or changed, only the second stage runs. Any other content at that path is rejected.
    """
    text_folders.require_path_available(HadoopPath(spark, output_path))
    stage_dir = HadoopPath(spark, handover_path)
    if text_folders.is_path_available(stage_dir):
        annotate_degrees(spark, input_path, handover_path)
    else:
        text_folders.require_complete(
            stage_dir, text_folders.fingerprint_input(spark, input_path)
        )
    write_count(triangle_count(read_degree_edges(spark, handover_path)), output_path)


def count_directly(spark: SparkSession, input_path: str, output_path: str) -> None:
    """Write the unlabelled triangle count from two-field lines only, with no annotation stage."""
    text_folders.require_path_available(HadoopPath(spark, output_path))
    # Materialize because the count scans twice; text is slow to parse and gzip is not splittable.
    arcs = save(read_edges(spark, input_path, exact=True)).frame
    write_count(triangle_count(arcs, order="id"), output_path, label=None)
