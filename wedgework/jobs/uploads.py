"""Jobs for unvalidated edge-list uploads, given as ``(line_id, upload_id, line_text)`` rows.

All uploads share one query plan, with ``upload_id`` in every key. A large upload is therefore
distributed across the cluster like any other graph, and an invalid one does not affect the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wedgework.functions.numbers import total
from wedgework.functions.rows import pooled
from wedgework.operators.forward_index import ForwardIndex
from wedgework.operators.graph import Graph
from wedgework.operators.skew import JoinSide, lookup
from wedgework.sources.edge_text import classify_lines
from wedgework.sources.files import HadoopPath
from wedgework.sources.scratch import save
from wedgework.sources.store import DELETED, Store, Table

LOADED_EDGES = Table(
    "edges",
    "line_id long, upload_id long, src long, dst long",
    ("upload_id",),
    unique=False,
)
QUARANTINE = Table(
    "quarantine",
    "line_id long, upload_id long, line_text string, reason string",
    ("upload_id",),
    unique=False,
)

_BAD_STATUSES = ("malformed", "overflow")


def triangles_per_upload(lines: DataFrame) -> DataFrame:
    """Return ``(upload_id, status, bad_lines, edges, triangles)``, with one graph per upload.

    Uploads with an invalid line have status ``failed`` and null counts; all others are ``ok``.
    """
    is_bad = F.col("status").isin(*_BAD_STATUSES).alias("is_bad")
    classified = classify_lines(lines, text="line_text")
    # Keep line_id so that a salted join can also spread duplicate lines across partitions.
    parsed = save(classified.select("line_id", "upload_id", "src", "dst", is_bad)).frame
    error_counts = save(
        parsed.groupBy("upload_id").agg(F.count_if("is_bad").alias("bad_lines"))
    )
    failed = JoinSide(
        error_counts.frame.filter(F.col("bad_lines") > 0), error_counts.bytes
    )
    graph = Graph.from_arcs(
        lookup(parsed, failed, ["upload_id"], "anti"), scope=["upload_id"]
    )
    index = ForwardIndex.of(graph)
    edge_counts = index.frame.selectExpr("upload_id", "size(neighbors) AS edges")
    is_ok = F.sum("bad_lines") == 0
    return (
        pooled(error_counts.frame, edge_counts, index.count())
        .groupBy("upload_id")
        .agg(
            F.when(is_ok, "ok").otherwise("failed").alias("status"),
            F.sum("bad_lines").alias("bad_lines"),
            F.when(is_ok, total("edges")).alias("edges"),
            F.when(is_ok, total("triangles")).alias("triangles"),
        )
    )


def count_uploads(lines: DataFrame, output_path: str) -> None:
    """Write :func:`triangles_per_upload` as a new Parquet table."""
    with HadoopPath(lines.sparkSession, output_path).published() as staging_path:
        triangles_per_upload(lines).write.parquet(str(staging_path))


def load_uploads(lines: DataFrame, store: Store) -> DataFrame:
    """Load valid lines into the edge table and invalid lines into the quarantine table.

    Reloading an upload replaces all its previous rows in both tables. Nothing is committed unless
    the loaded, quarantined and skipped counts reconcile with the input row count. Returns the
    status of each line as ``(line_id, upload_id, status, src, dst)``.
    """
    is_edge = F.col("status") == "edge"
    is_bad = F.col("status").isin(*_BAD_STATUSES)
    classified = classify_lines(lines, text="line_text")
    parsed = save(
        classified.withColumn("line_text", F.when(is_bad, F.col("line_text"))),
        loaded=F.count_if(is_edge),
        quarantined=F.count_if(is_bad),
        skipped=F.count_if(F.col("status") == "skipped"),
    )
    if (input_count := lines.count()) != sum(parsed.metrics.values()):
        raise ValueError(f"{input_count} lines came in, but {parsed.metrics} went out")

    tombstones = save(
        parsed.frame.select("upload_id", F.lit(True).alias(DELETED)).distinct()
    )
    inserts = parsed.frame.withColumns(
        {"reason": F.col("status"), DELETED: F.lit(False)}
    )
    store.commit(
        {
            LOADED_EDGES: pooled(tombstones.frame, inserts.filter(is_edge)),
            QUARANTINE: pooled(tombstones.frame, inserts.filter(is_bad)),
        },
        expected_rows={
            LOADED_EDGES: tombstones.rows + parsed.metrics["loaded"],
            QUARANTINE: tombstones.rows + parsed.metrics["quarantined"],
        },
    )
    return parsed.frame.select("line_id", "upload_id", "status", "src", "dst")
