"""Edge lists as text: one record per line, whitespace-delimited fields, no header.

==================  =======================================
Edge list           ``src dst``
Annotated edges     ``src<tab>dst src_degree dst_degree``
Labelled total      ``Result<tab>N``
Unlabelled total    ``N``
==================  =======================================

An input path may be a file, a directory or a glob, and compressed files are read transparently.
An output path is a directory that must not exist yet; it contains ``_SUCCESS`` only when complete.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wedgework.functions.fields import has_fields, has_integer_fields, integer_fields
from wedgework.sources import text_folders
from wedgework.sources.files import HadoopPath

EDGE_FIELDS = ("src", "dst")
DEGREE_EDGE_FIELDS = ("src", "dst", "src_degree", "dst_degree")
TOTAL_LABEL = "Result"


def parse_lines(
    lines: DataFrame,
    columns: Sequence[str],
    *,
    text: str = "value",
    exact: bool = False,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Parse the leading fields of each line as 64-bit integers, failing on malformed values.

    Lines with too few fields are skipped. Extra fields are ignored, unless ``exact`` is set, which
    skips those lines too. The columns in ``keep`` are passed through.
    """
    line = F.col(text)
    error = F.raise_error(
        F.concat(F.lit("not a signed 64-bit integer in line: "), line)
    )
    values = integer_fields(line, len(columns))
    record = F.struct(
        *(F.coalesce(value, error).alias(n) for n, value in zip(columns, values))
    )
    # Use a generator so each line is parsed exactly once: downstream filters are not pushed into
    # it, and unused fields are still validated.
    records = F.when(has_fields(line, len(columns), exact=exact), F.array(record))
    return lines.select(F.inline(records), *keep)


def parse_valid_lines(
    lines: DataFrame, columns: Sequence[str], *, text: str = "value"
) -> DataFrame:
    """Parse like :func:`parse_lines`, but skip malformed lines instead of failing the job."""
    values = integer_fields(F.col(text), len(columns))
    record = F.struct(*(value.alias(name) for name, value in zip(columns, values)))
    return lines.select(F.inline(F.array(record))).dropna()


def classify_lines(lines: DataFrame, *, text: str = "value") -> DataFrame:
    """Add ``status``, ``src`` and ``dst`` to raw edge-list lines without failing on bad input.

    The status is ``skipped`` (fewer than two fields), ``malformed`` (not integers), ``overflow``
    (exceeds 64 bits) or ``edge``. The endpoints are null unless the status is ``edge``.
    """
    line = F.col(text)
    record = F.struct(*integer_fields(line, 2))
    parsed = lines.select("*", F.inline(F.array(record)).alias(*EDGE_FIELDS))
    is_edge = F.col("src").isNotNull() & F.col("dst").isNotNull()
    status = (
        F.when(is_edge, "edge")
        .when(~has_fields(line, 2), "skipped")
        .when(has_integer_fields(line, 2), "overflow")
        .otherwise("malformed")
    )
    endpoints = (F.when(is_edge, F.col(name)).alias(name) for name in EDGE_FIELDS)
    return parsed.select(*lines.columns, status.alias("status"), *endpoints)


def read_edges(spark: SparkSession, path: str, *, exact: bool = False) -> DataFrame:
    """Read an edge list as ``(src, dst)``. With ``exact``, only two-field lines are used."""
    return parse_lines(spark.read.text(path), EDGE_FIELDS, exact=exact)


def read_degree_edges(spark: SparkSession, path: str) -> DataFrame:
    """Read degree-annotated edges as ``(src, dst, src_degree, dst_degree)``."""
    return parse_lines(spark.read.text(path), DEGREE_EDGE_FIELDS)


def read_count(spark: SparkSession, path: str) -> DataFrame:
    """Read a labelled or unlabelled total as ``(triangles, value)``; ``value`` is the raw line."""
    triangle_count = F.substring_index("value", "\t", -1).cast("long")
    return spark.read.text(path).select(triangle_count.alias("triangles"), "value")


def format_degree_edges(degree_edges: DataFrame) -> DataFrame:
    """Format degree-annotated edges as text lines in a single ``value`` column."""
    trailing_fields = F.concat_ws(" ", "dst", "src_degree", "dst_degree")
    return degree_edges.select(F.concat_ws("\t", "src", trailing_fields).alias("value"))


def write_degree_edges(degree_edges: DataFrame, path: str) -> None:
    """Write degree-annotated edges to a directory of text files."""
    write = partial(text_folders.write_lines, format_degree_edges(degree_edges))
    text_folders.publish(HadoopPath(degree_edges.sparkSession, path), write)


def write_count(
    count_df: DataFrame, path: str, *, label: str | None = TOTAL_LABEL
) -> None:
    """Write single-row ``count_df`` to a directory as one text line, omitting ``label`` if None."""
    [(line,)] = count_df.select(F.concat_ws("\t", F.lit(label), "triangles")).take(2)

    def write(staging_dir: HadoopPath) -> None:
        (staging_dir / "part-00000.txt").write_text(f"{line}\n")

    text_folders.publish(HadoopPath(count_df.sparkSession, path), write, origin=line)
