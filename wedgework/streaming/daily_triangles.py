"""Count the triangles that form within a single day of event time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from wedgework.functions.numbers import total
from wedgework.functions.rows import pooled
from wedgework.functions.times import utc_date
from wedgework.operators.changes import degree_changes, new_edges, triangle_changes
from wedgework.operators.edges import adjacency, simple_edges
from wedgework.sources.scratch import save
from wedgework.sources.store import Store, Table, View
from wedgework.sources.tables import SCHEMAS
from wedgework.streaming.feed import filter_follows, write_stream_to_store, is_late

DAYS = Table(
    "days",
    "event_date date, edges long, triangles long, late_events long",
    ("event_date",),
)
LATE_EVENTS = Table("late_events", f"{SCHEMAS['edge_events']}, event_date date")
DAY_ADJACENCY = Table(
    "day_adjacency", "event_date date, src long, dst long", vertex="src"
)
DAY_DEGREES = Table(
    "day_degrees",
    "event_date date, id long, degree long",
    ("event_date", "id"),
    vertex="id",
)

_DAY_KEY = ["event_date"]
_METRIC_COLUMNS = ("edges", "triangles", "late_events")


def count_daily_triangles(events: DataFrame, root: str) -> DataStreamWriter:
    """Maintain one row per UTC date in ``DAYS``, counting its distinct follow edges and triangles.

    Late follows are excluded from the graph. Each is written to ``LATE_EVENTS`` once and counted
    for its date. A date's row is created by its first event and updated with each batch, so recent
    dates do not wait for a watermark.
    """
    follows = filter_follows(events).dropna(subset="event_time")
    return write_stream_to_store(
        follows.withColumn("event_date", utc_date("event_time")),
        root,
        _update_daily_counts,
    )


def _update_daily_counts(store: Store, events: DataFrame, batch_id: int) -> None:
    batch = save(events, first=F.min("event_date"), last=F.max("event_date"))
    if not batch.rows:
        return

    def view_batch_dates(table: Table) -> View:
        """Filter to the batch's dates. Parquet statistics skip the rest as history grows."""
        in_date_range = F.col("event_date").between(
            batch.metrics["first"], batch.metrics["last"]
        )
        return store.view(table, in_date_range)

    stored_adjacency = view_batch_dates(DAY_ADJACENCY)
    stored_degrees = view_batch_dates(DAY_DEGREES)
    edges = new_edges(
        stored_adjacency, simple_edges(batch.frame.filter(~is_late()), _DAY_KEY)
    )
    degrees = degree_changes(stored_degrees, edges, _DAY_KEY)
    triangles = triangle_changes(
        stored_adjacency, stored_degrees, edges, degrees, _DAY_KEY
    )
    stored_late_events = view_batch_dates(LATE_EVENTS).whole()
    late_events = (
        batch.frame.filter(is_late())
        .distinct()
        .join(stored_late_events, "event_id", "anti")
    )

    daily_counts = pooled(
        view_batch_dates(DAYS).whole(),
        edges.frame.selectExpr(*_DAY_KEY, "1 AS edges"),
        triangles.selectExpr(*_DAY_KEY, "1 AS triangles"),
        late_events.selectExpr(*_DAY_KEY, "1 AS late_events"),
    )
    updates = {
        DAYS: daily_counts.groupBy(*_DAY_KEY).agg(
            *(total(metric).alias(metric) for metric in _METRIC_COLUMNS)
        ),
        LATE_EVENTS: late_events,
        DAY_ADJACENCY: adjacency(edges.frame),
        DAY_DEGREES: degrees.frame.withColumnRenamed("new_degree", "degree"),
    }
    store.commit(updates, batch_id=batch_id)
