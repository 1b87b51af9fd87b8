"""Incrementally ingest edge-list files into a deduplicated edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from wedgework.operators.edges import canonicalize
from wedgework.operators.skew import JoinSide
from wedgework.sources.edge_text import classify_lines
from wedgework.sources.scratch import save
from wedgework.sources.store import Store, Table
from wedgework.streaming.feed import write_stream_to_store

EDGE_COUNTS = Table(
    "edges", "src long, dst long, line_count long", ("src", "dst"), vertex="src"
)
QUARANTINE = Table("quarantine", "file_path string, line_text string, reason string")


def ingest_edge_files(lines: DataFrame, root: str) -> DataStreamWriter:
    """Maintain the line count of each unordered pair in ``EDGE_COUNTS``, with ``src <= dst``.

    ``lines`` comes from ``read_line_stream``. Invalid lines are written to ``QUARANTINE`` in the
    same commit and do not fail the stream.
    """
    return write_stream_to_store(
        classify_lines(lines, text="line_text"), root, _ingest_batch
    )


def _ingest_batch(store: Store, lines: DataFrame, batch_id: int) -> None:
    is_invalid = ~F.col("status").isin("edge", "skipped")
    rejection = F.struct("file_path", "line_text", F.col("status").alias("reason"))
    parsed = save(
        lines.select("src", "dst", F.when(is_invalid, rejection).alias("rejection"))
    )
    pairs = canonicalize(parsed.frame.select("src", "dst"))
    stored_counts = store.view(EDGE_COUNTS).matching(
        JoinSide.at_most(pairs, parsed.rows)
    )
    counts = (
        stored_counts.union(pairs.withColumn("line_count", F.lit(1)))
        .groupBy("src", "dst")
        .agg(F.sum("line_count").alias("line_count"))
    )
    rejected = parsed.frame.dropna(subset="rejection").select("rejection.*")
    store.commit({EDGE_COUNTS: counts, QUARANTINE: rejected}, batch_id=batch_id)
