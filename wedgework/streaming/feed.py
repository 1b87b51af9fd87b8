"""Streaming sources, event filters and the exactly-once sink."""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from wedgework.functions.rows import pooled
from wedgework.functions.tasks import deduplicate_within_batches
from wedgework.functions.times import to_micros, micros_between
from wedgework.operators.edges import drop_loops
from wedgework.sources.scratch import save, scratch_scope
from wedgework.sources.store import Store, Table
from wedgework.sources.tables import SCHEMAS

ALLOWED_LATENESS = timedelta(hours=24)

OUT_OF_ORDER = Table(
    "out_of_order", "event_id long, src long, dst long, event_time timestamp"
)
_ARRIVALS = Table("arrivals", "latest long")

# The extra hour is how far out of arrival order events can be delivered without data loss.
_WATERMARK_DELAY = ALLOWED_LATENESS + timedelta(hours=1)

# By default Spark skips a file that is a week older than the newest one it has seen.
_SOURCE_OPTIONS = {"maxFileAge": "36500d"}

_log = logging.getLogger(__name__)


def read_event_stream(
    spark: SparkSession, path: str, **options: str | int
) -> DataFrame:
    """Stream arc events from a Parquet folder. ``options`` are passed to Spark's file source."""
    reader = spark.readStream.options(**_SOURCE_OPTIONS | options)
    return reader.schema(SCHEMAS["edge_events"]).parquet(path)


def read_line_stream(spark: SparkSession, path: str, **options: str | int) -> DataFrame:
    """Stream text files from a folder and its subfolders as ``(file_path, line_text)``."""
    reader = spark.readStream.options(**_SOURCE_OPTIONS | options)
    lines = reader.text(path, recursiveFileLookup=True)
    return lines.select("_metadata.file_path", F.col("value").alias("line_text"))


def filter_follows(events: DataFrame) -> DataFrame:
    """Return the events that add an arc between two different accounts."""
    return drop_loops(events).filter(F.col("op") == "add")


def is_late() -> Column:
    """Return whether an event's arrival delay exceeds :data:`ALLOWED_LATENESS`; null if unknown.

    This depends on the event alone, so unlike a watermark it does not vary with batch boundaries.
    """
    return micros_between("event_time", "arrived_at") > to_micros(ALLOWED_LATENESS)


def watermark_on_time_follows(events: DataFrame) -> DataFrame:
    """Return the on-time follows as ``(event_id, src, dst, event_time)``, with a watermark.

    The watermark lets Spark evict old state, but must never drop an on-time event. A second input
    that emits no rows therefore adds a watermark on arrival time. Spark uses the minimum of the
    two, so a future-dated event cannot advance the global watermark.
    """
    delay = f"{int(_WATERMARK_DELAY.total_seconds())} seconds"
    columns = ["event_id", "src", "dst"]
    on_time_follows = deduplicate_within_batches(_filter_on_time_follows(events))
    arrivals = events.select(*columns, F.col("arrived_at").alias("event_time"))
    watermark_only_df = arrivals.withWatermark("event_time", delay).filter(
        F.hour("event_time") < 0
    )
    return on_time_follows.withWatermark("event_time", delay).union(watermark_only_df)


def _filter_on_time_follows(events: DataFrame) -> DataFrame:
    return (
        filter_follows(events)
        .filter(~is_late())
        .select("event_id", "src", "dst", "event_time")
    )


def write_watermarked_stream(
    results: DataFrame, events: DataFrame, root: str, table: Table
) -> DataStreamWriter:
    """Commit results derived from :func:`watermark_on_time_follows` and report possible data loss.

    An on-time follow can still fall behind the watermark if its file was delivered out of order.
    Such follows are logged and written to ``OUT_OF_ORDER`` in the same commit. They may include
    duplicates of follows already counted, because the deduplication state has been evicted.
    """
    stream = pooled(
        results.select(F.struct("*").alias("result")),
        _filter_on_time_follows(events).select(F.struct("*").alias("follow")),
        events.select(F.unix_micros("arrived_at").alias("latest")),
    )

    def process_batch(store: Store, batch_df: DataFrame, batch_id: int) -> None:
        latest_arrival = store.read(_ARRIVALS).agg(F.max("latest")).first()[0]
        is_behind_watermark = F.unix_micros("follow.event_time") + to_micros(
            _WATERMARK_DELAY
        ) <= F.lit(latest_arrival)
        batch = save(
            batch_df, behind=F.count_if(is_behind_watermark), latest=F.max("latest")
        )
        changes = {
            table: batch.frame.dropna(subset="result").select("result.*"),
            _ARRIVALS: store.spark.range(1).select(
                F.lit(batch.metrics["latest"]).alias("latest")
            ),
        }
        if out_of_order_count := batch.metrics["behind"]:
            _log.warning(
                "%d follows came out of order and may be missed; see %s",
                out_of_order_count,
                root,
            )
            changes[OUT_OF_ORDER] = (
                batch.frame.filter(is_behind_watermark).select("follow.*").distinct()
            )
        store.commit(changes, batch_id=batch_id)

    return write_stream_to_store(stream, root, process_batch)


def write_stream_to_store(
    stream: DataFrame, root: str, process_batch: Callable[[Store, DataFrame, int], None]
) -> DataStreamWriter:
    """Commit each micro-batch under ``root`` using ``process_batch(store, batch_df, batch_id)``.

    Spark replays a batch if the query stopped before checkpointing it. The store records the batch
    id in the same commit as the data, so replays are detected and writes are idempotent. Scratch
    tables are cleaned up after each batch.
    """
    initial_store = Store(stream.sparkSession, root)
    checkpoint = initial_store.root / "_checkpoint"
    if initial_store.batch_id >= 0 and not checkpoint.exists():
        raise FileNotFoundError(
            f"{checkpoint} is gone, so the tables beside it cannot be resumed"
        )

    def process_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        store = Store(batch_df.sparkSession, root)
        if batch_id <= store.batch_id:
            # Upstream stateful operators only commit their state if the batch is fully consumed.
            batch_df.write.format("noop").mode("append").save()
        else:
            with scratch_scope(batch_df.sparkSession):
                process_batch(store, batch_df, batch_id)

    return stream.writeStream.foreachBatch(process_batch_once).option(
        "checkpointLocation", str(checkpoint)
    )
