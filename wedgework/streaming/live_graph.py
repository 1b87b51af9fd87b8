"""Incrementally maintain degrees and triangle counts from arc events, regardless of lateness."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from wedgework.functions.numbers import uniform_hash
from wedgework.jobs.stored_graph import (
    DEGREES,
    TOTALS,
    VERTEX_TRIANGLES,
    StoredGraph,
    get_latest_metrics,
)
from wedgework.operators.edges import canonicalize, dedup_edges
from wedgework.sources.scratch import save
from wedgework.sources.store import Store, Table
from wedgework.streaming.feed import filter_follows, write_stream_to_store

ESTIMATES = Table(
    "estimates",
    "version long, stored_edges long, triangles_estimate double, probability double, seed long",
)


def track_graph(
    events: DataFrame,
    root: str,
    tables: Iterable[Table],
    crawl: DataFrame | None = None,
) -> DataStreamWriter:
    """Apply add and remove events to the ``StoredGraph`` under ``root``, maintaining ``tables``.

    On the first run the graph is initialised from the raw arcs in ``crawl``, or starts empty.
    """
    tables = tuple(tables)
    if crawl is not None:
        StoredGraph(Store(crawl.sparkSession, root), tables).load_crawl(crawl)

    def process_batch(store: Store, batch_df: DataFrame, batch_id: int) -> None:
        StoredGraph(store, tables).apply_events(batch_df, batch_id=batch_id)

    return write_stream_to_store(events, root, process_batch)


def track_degrees(
    events: DataFrame, root: str, crawl: DataFrame | None = None
) -> DataStreamWriter:
    """Maintain ``DEGREES``. A vertex that loses its last arc is deleted."""
    return track_graph(events, root, [DEGREES], crawl)


def track_vertex_triangles(
    events: DataFrame, root: str, crawl: DataFrame | None = None
) -> DataStreamWriter:
    """Maintain ``VERTEX_TRIANGLES``. A vertex that loses its last triangle is deleted."""
    return track_graph(events, root, [VERTEX_TRIANGLES], crawl)


def count_triangles(events: DataFrame, root: str) -> DataStreamWriter:
    """Append the cumulative follow edge and triangle counts to ``TOTALS`` after each batch.

    Removals are ignored, so the graph only grows.
    """

    def process_batch(store: Store, batch_df: DataFrame, batch_id: int) -> None:
        store.commit(
            StoredGraph(store, [TOTALS]).additions(dedup_edges(batch_df)),
            batch_id=batch_id,
        )

    return write_stream_to_store(_extract_follow_edges(events), root, process_batch)


def estimate_triangles(
    events: DataFrame, root: str, *, probability: float = 0.5, seed: int = 0
) -> DataStreamWriter:
    """Like :func:`count_triangles`, but store a sample of the edges and append to ``ESTIMATES``.

    Edges are sampled by a hash of their endpoints, so duplicates do not bias the sample. A triangle
    is retained with probability ``probability**3``, and the count is scaled up accordingly. See
    Tsourakakis, Kang, Miller and Faloutsos, "DOULION" (2009).
    """
    if not 0 < probability <= 1:
        raise ValueError("probability must be above 0 and at most 1")
    stored_estimates = Store(events.sparkSession, root).read(ESTIMATES)
    stored_params = stored_estimates.select("probability", "seed").first()
    if stored_params not in (None, (probability, seed)):
        raise ValueError(
            f"the sample under {root} was drawn with {stored_params.asDict()}"
        )

    def process_batch(store: Store, batch_df: DataFrame, batch_id: int) -> None:
        updates = StoredGraph(store, [TOTALS]).additions(dedup_edges(batch_df))
        updates[TOTALS] = save(updates[TOTALS]).frame
        updates[ESTIMATES] = updates[TOTALS].select(
            "version",
            F.col("edges").alias("stored_edges"),
            (F.col("triangles") / probability**3).alias("triangles_estimate"),
            F.lit(probability).alias("probability"),
            F.lit(seed).alias("seed"),
        )
        store.commit(updates, batch_id=batch_id)

    sampled_edges = _extract_follow_edges(events).filter(
        uniform_hash(seed, "src", "dst") < probability
    )
    return write_stream_to_store(sampled_edges, root, process_batch)


def get_latest_estimate(store: Store) -> DataFrame:
    """Return the latest ``(stored_edges, triangles_estimate)`` row; zeros before the first batch."""
    return get_latest_metrics(
        store.read(ESTIMATES), ["stored_edges", "triangles_estimate"]
    )


def _extract_follow_edges(events: DataFrame) -> DataFrame:
    return canonicalize(filter_follows(events).select("src", "dst"))
