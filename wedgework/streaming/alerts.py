"""Streaming alerts on follow events: wedge closures, follower bursts and follow-backs."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from wedgework.functions.numbers import floor_divide, integer_divide
from wedgework.functions.rows import pooled
from wedgework.functions.times import to_micros
from wedgework.jobs.stored_graph import ADJACENCY, DEGREES, graph_tables
from wedgework.operators.changes import new_edges
from wedgework.operators.edges import canonicalize, dedup_edges, symmetrize
from wedgework.operators.graph import Graph, explode_endpoints
from wedgework.operators.neighbors import common_neighbors
from wedgework.operators.skew import JoinSide, balanced_join, lookup, tiled_join
from wedgework.sources.scratch import save
from wedgework.sources.store import Store, Table
from wedgework.streaming.feed import (
    filter_follows,
    write_stream_to_store,
    write_watermarked_stream,
    is_late,
    watermark_on_time_follows,
)

CLOSURES = Table("closures", "event_id long, src long, dst long, closed_wedges long")
BURSTS = Table(
    "bursts",
    "id long, window_start timestamp, new_followers long",
    ("id", "window_start"),
)
RETURNED_FOLLOWS = Table(
    "returned_follows",
    "first_event_id long, second_event_id long, src long, dst long, delay_seconds long",
)
TIMELY_FOLLOWS = Table(
    "timely_follows", "event_id long, src long, dst long, micros long"
)

_ARC = ["src", "dst"]


def flag_wedge_closures(events: DataFrame, root: str, graph: Graph) -> DataStreamWriter:
    """Append to ``CLOSURES`` each follow whose endpoints have common neighbours but no edge.

    ``graph`` is stored on the first run and is static: events do not update it. Duplicate events
    are flagged only once.
    """
    if not (initial_store := Store(graph.spark, root)).has(ADJACENCY):
        initial_store.commit(graph_tables(graph))

    def process_batch(store: Store, batch_df: DataFrame, batch_id: int) -> None:
        event_id = F.col("event.event_id")
        batch = save(batch_df.distinct(), first=F.min(event_id), last=F.max(event_id))
        if not batch.rows:
            return
        adjacency = store.view(ADJACENCY)
        degrees = store.view(DEGREES)
        candidates = new_edges(adjacency, dedup_edges(batch.frame))
        endpoint_degrees = save(
            degrees.matching(
                JoinSide(
                    candidates.frame.select(explode_endpoints()), 2 * candidates.bytes
                )
            )
        )
        stored_graph = Graph.from_tables(adjacency.around, degrees.whole())
        wedges = common_neighbors(
            stored_graph, candidates, JoinSide.of(endpoint_degrees)
        )
        counts = canonicalize(wedges).groupBy("src", "dst").count()
        flagged = lookup(
            batch.frame, JoinSide.at_most(counts, batch.rows), ["src", "dst"]
        )
        in_id_range = F.col("event_id").between(
            batch.metrics["first"], batch.metrics["last"]
        )
        closures = flagged.select(
            "event.*", F.col("count").alias("closed_wedges")
        ).join(store.read(CLOSURES).filter(in_id_range), "event_id", "anti")
        store.commit({CLOSURES: closures}, batch_id=batch_id)

    event = F.struct("event_id", "src", "dst").alias("event")
    return write_stream_to_store(
        canonicalize(filter_follows(events).select("src", "dst", event)),
        root,
        process_batch,
    )


def flag_follower_bursts(
    events: DataFrame,
    root: str,
    *,
    min_followers: int = 10,
    window: str = "1 hour",
    slide: str = "15 minutes",
) -> DataStreamWriter:
    """Upsert into ``BURSTS`` each account and event-time window with enough distinct new followers.

    Late events are dropped. An alert is written as soon as its window reaches ``min_followers``,
    and is updated as more events arrive. Followers are deduplicated under their own state key
    before being counted, so no state entry grows with the size of a burst.
    """
    counts = (
        watermark_on_time_follows(events)
        .select(F.window("event_time", window, slide), "src", "dst")
        .dropDuplicates(["window", "src", "dst"])
        .groupBy("window", "dst")
        .count()
        .filter(F.col("count") >= min_followers)
        .selectExpr(
            "dst AS id", "window.start AS window_start", "count AS new_followers"
        )
    )
    return write_watermarked_stream(counts, events, root, BURSTS).outputMode("update")


def flag_returned_follows(
    events: DataFrame, root: str, *, within: timedelta = timedelta(hours=24)
) -> DataStreamWriter:
    """Append to ``RETURNED_FOLLOWS`` each pair of reciprocal follows at most ``within`` apart.

    Late events are dropped; the rest may be duplicated or arrive out of order. They are stored in
    ``TIMELY_FOLLOWS``, from which a batch reads only its own time range, padded by ``within``.
    Each batch counts its own arcs, so a pair is spread across tasks as soon as it is a hot key.
    """
    initial_store = Store(events.sparkSession, root)
    reach = to_micros(within)
    if initial_store.has(RETURNED_FOLLOWS) and not initial_store.has(TIMELY_FOLLOWS):
        raise ValueError(
            f"{root} lacks the follows behind its pairs, so it cannot be resumed"
        )

    def process_batch(store: Store, batch_df: DataFrame, batch_id: int) -> None:
        batch = save(batch_df.distinct(), first=F.min("micros"), last=F.max("micros"))
        if not batch.rows:
            return
        time_range = batch.metrics["first"] - reach, batch.metrics["last"] + reach
        follows_in_range = store.read(TIMELY_FOLLOWS).filter(
            F.col("micros").between(*time_range)
        )
        arcs = save(symmetrize(batch.frame.select(*_ARC)).distinct())
        known_follows = save(lookup(follows_in_range, JoinSide.of(arcs), _ARC, "semi"))
        new_follows = save(
            balanced_join(
                JoinSide.of(batch), JoinSide.of(known_follows), ["event_id"], "anti"
            )
        ).frame
        follow_backs = _returned(new_follows, known_follows.frame, reach)
        store.commit(
            {TIMELY_FOLLOWS: new_follows, RETURNED_FOLLOWS: follow_backs},
            batch_id=batch_id,
        )

    on_time_follows = filter_follows(events).filter(~is_late())
    follows = on_time_follows.select(
        "event_id", *_ARC, F.unix_micros("event_time").alias("micros")
    )
    return write_stream_to_store(follows, root, process_batch)


def _returned(new: DataFrame, known: DataFrame, reach: int) -> DataFrame:
    """Return each follow-back pair involving a new follow once, joining on arc and time bucket."""
    follow = F.struct("micros", "event_id", *_ARC)
    time_bucket = floor_divide(F.col("micros"), max(1, reach))
    candidate_bucket = F.explode(F.sequence(time_bucket - 1, time_bucket + 1))
    forward_df = new.select(
        *_ARC, candidate_bucket.alias("stretch"), follow.alias("one")
    )
    reverse_df = pooled(new, known.withColumn("is_known", F.lit(True))).select(
        "dst", "src", time_bucket, follow, "is_known"
    )
    join_keys = [*_ARC, "stretch"]
    first = F.least("one", "other")
    second = F.greatest("one", "other")
    delay = second["micros"] - first["micros"]
    return (
        tiled_join(
            forward_df, reverse_df.toDF(*join_keys, "other", "is_known"), join_keys
        )
        .filter((F.col("is_known") | (F.col("src") < F.col("dst"))) & (delay <= reach))
        .select(
            first["event_id"].alias("first_event_id"),
            second["event_id"].alias("second_event_id"),
            *(first[endpoint].alias(endpoint) for endpoint in _ARC),
            integer_divide(delay, to_micros(timedelta(seconds=1))).alias(
                "delay_seconds"
            ),
        )
    )
