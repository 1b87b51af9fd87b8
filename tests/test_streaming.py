"""Compare each streaming job with brute-force results after a restart and a mid-batch crash."""

from __future__ import annotations

import math
import os
import random
import time
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests import brute_force
from tests.conftest import CLUSTER_PLAN_CONF, create_isolated_session
from tests.samples import (
    START_TIME,
    Event,
    make_arrow_table,
    clique,
    frame,
    make_graph,
    make_dirty_arcs,
    make_dirty_events,
    rows,
)
from wedgework import cli
from wedgework.functions.tasks import deduplicate_within_batches
from wedgework.jobs.stored_graph import DEGREES, TOTALS, VERTEX_TRIANGLES
from wedgework.sources.store import Store
from wedgework.sources.tables import SCHEMAS
from wedgework.streaming import alerts, daily_triangles, edge_files, live_graph
from wedgework.streaming.feed import OUT_OF_ORDER, read_event_stream

DAY = timedelta(hours=24)
EVENTS = make_dirty_events()
# The batches overlap, so the second one redelivers some events.
EVENT_BATCHES = [EVENTS[:170], EVENTS[140:]]


def valid_follow_events(events) -> set[Event]:
    return {
        e
        for e in events
        if e.op == "add" and None not in (e.src, e.dst) and e.src != e.dst
    }


def on_time_follow_events(events) -> set[Event]:
    return {
        e
        for e in valid_follow_events(events)
        if e.event_time and e.arrived_at - e.event_time <= DAY
    }


def event_endpoints(events) -> list[tuple]:
    return [(event.src, event.dst) for event in events]


def backdate(path: Path, days: int) -> None:
    os.utime(path, (time.time() - days * DAY.total_seconds(),) * 2)


@pytest.fixture
def replay(spark, tmp_path: Path, monkeypatch):
    """Run a job once per batch. The first run crashes between the store commit and Spark's checkpoint.

    Each input file's modification time is a month earlier than the previous one's, as in a backfill,
    and the session time zone observes daylight saving time.
    """
    conf = {
        "spark.sql.shuffle.partitions": 2,
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = create_isolated_session(spark, conf)
    input_dir = tmp_path / "inbox"
    store_root = str(tmp_path / "root")
    original_commit = Store.commit
    input_dir.mkdir()

    def commit_then_crash(store, changes, batch_id=None):
        original_commit(store, changes, batch_id=batch_id)
        if batch_id is not None:
            raise RuntimeError("crashed")

    def run_query(job):
        query = (
            job(read_event_stream(session, str(input_dir)), store_root)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
        return query

    def replay_batches(job, batches=EVENT_BATCHES, **extra_conf):
        for name, value in extra_conf.items():
            session.conf.set(name, str(value))
        for batch_index, events in enumerate(batches):
            pq.write_table(
                make_arrow_table(events, SCHEMAS["edge_events"]),
                input_dir / f"{batch_index}.parquet",
            )
            backdate(input_dir / f"{batch_index}.parquet", days=30 * batch_index)
            if batch_index == 0:
                with monkeypatch.context() as patch:
                    patch.setattr(Store, "commit", commit_then_crash)
                    with pytest.raises(StreamingQueryException, match="crashed"):
                        run_query(job)
            else:
                replay_batches.progress = run_query(job).lastProgress
        return Store(spark, store_root)

    return replay_batches


def test_degree_tracking_handles_out_of_order_events(replay):
    store = replay(live_graph.track_degrees, EVENT_BATCHES[::-1])
    expected = brute_force.degrees(
        brute_force.replay_edge_events([], EVENTS), loops=True
    )
    assert dict(rows(store.read(DEGREES))) == expected


def test_vertex_triangles_are_bootstrapped_from_crawl(spark, replay):
    crawl = make_dirty_arcs()
    store = replay(
        partial(live_graph.track_vertex_triangles, crawl=frame(spark, crawl))
    )
    expected = brute_force.vertex_triangles(
        brute_force.replay_edge_events(crawl, EVENTS)
    )
    assert dict(rows(store.read(VERTEX_TRIANGLES))) == expected


def test_running_totals_are_written_after_each_batch(replay):
    store = replay(live_graph.count_triangles)
    cumulative_arcs = [
        event_endpoints(valid_follow_events(events))
        for events in (EVENT_BATCHES[0], EVENTS)
    ]
    expected = [
        (len(brute_force.edges(arcs)), len(brute_force.triangles(arcs)))
        for arcs in cumulative_arcs
    ]
    assert rows(store.read(TOTALS).select("edges", "triangles")) == expected


def test_triangle_estimate_samples_half_the_edges_despite_duplicates(
    spark, replay, tmp_path
):
    arcs = clique(range(60))
    first_batch = [
        Event(n, src, dst, "add", None, START_TIME) for n, (src, dst) in enumerate(arcs)
    ]
    reciprocal_batch = [
        Event(-1 - e.event_id, e.dst, e.src, "add", START_TIME, START_TIME)
        for e in first_batch
    ]
    store = replay(live_graph.estimate_triangles, [first_batch, reciprocal_batch])
    [(sample_size, estimate)] = rows(live_graph.get_latest_estimate(store))
    assert abs(sample_size - len(arcs) / 2) < 2 * math.sqrt(len(arcs))
    assert estimate == pytest.approx(math.comb(60, 3), rel=0.25)
    assert {row[1:3] for row in rows(store.read(live_graph.ESTIMATES))} == {
        (sample_size, estimate)
    }
    event_stream = read_event_stream(spark, str(tmp_path))
    with pytest.raises(ValueError, match="was drawn with"):
        live_graph.estimate_triangles(event_stream, str(store.root), seed=1)


def test_daily_triangles_route_late_events_to_separate_table(replay):
    store = replay(daily_triangles.count_daily_triangles)
    events_by_day = defaultdict(set)
    for event in valid_follow_events(EVENTS):
        if event.event_time:
            events_by_day[event.event_time.date()].add(event)
    expected, late_ids = [], []
    for day, events in sorted(events_by_day.items()):
        arcs, late_events = event_endpoints(
            on_time_follow_events(events)
        ), events - on_time_follow_events(events)
        expected_sets = (
            brute_force.edges(arcs),
            brute_force.triangles(arcs),
            late_events,
        )
        expected.append((day, *map(len, expected_sets)))
        late_ids += [(event.event_id,) for event in late_events]
    assert rows(store.read(daily_triangles.DAYS)) == expected
    assert rows(store.read(daily_triangles.LATE_EVENTS).select("event_id")) == sorted(
        late_ids
    )


def test_wedge_closures_are_flagged_exactly_once(spark, replay):
    crawl = make_dirty_arcs()
    store = replay(partial(alerts.flag_wedge_closures, graph=make_graph(spark, crawl)))
    neighbors = defaultdict(set, brute_force.neighbors(crawl))
    expected = [
        (e.event_id, e.src, e.dst, len(neighbors[e.src] & neighbors[e.dst]))
        for e in valid_follow_events(EVENTS)
        if e.dst not in neighbors[e.src] and neighbors[e.src] & neighbors[e.dst]
    ]
    assert rows(store.read(alerts.CLOSURES)) == sorted(expected) != []


# An event dated a year ahead must not cause the watermark to drop subsequent events.
FUTURE_DATED_EVENT = Event(-1, 2, 3, "add", START_TIME + 365 * DAY, START_TIME)
THREE_EVENT_BATCHES = [
    [FUTURE_DATED_EVENT, *EVENTS[:100]],
    EVENTS[90:200],
    EVENTS[150:],
]


def test_bursts_count_distinct_followers_per_window(replay):
    store = replay(
        partial(alerts.flag_follower_bursts, min_followers=2), THREE_EVENT_BATCHES
    )
    followers = defaultdict(set)
    for event in on_time_follow_events(EVENTS):
        for slide_index in range(4):
            followers[
                event.dst, event.event_time - timedelta(minutes=15 * slide_index)
            ].add(event.src)
    expected = [(*key, len(ids)) for key, ids in followers.items() if len(ids) >= 2]
    bursts = rows(store.read(alerts.BURSTS))
    actual = [
        (vertex, start.astimezone(timezone.utc), n) for vertex, start, n in bursts
    ]
    assert actual == sorted(expected) != []
    redelivered_ids = {event.event_id for event in EVENTS[90:100] + EVENTS[150:200]}
    assert {row[0] for row in rows(store.read(OUT_OF_ORDER))} <= redelivered_ids
    assert all(operator.numRowsRemoved for operator in replay.progress.stateOperators)


def test_on_time_follow_behind_watermark_is_reported(replay, caplog):
    earliest, latest = (
        Event(n, n, 9, "add", START_TIME + n * DAY, START_TIME + n * DAY)
        for n in (0, 5)
    )
    store = replay(
        partial(alerts.flag_follower_bursts, min_followers=1),
        [[latest], [latest], [earliest]],
    )
    assert {count for _, _, count in rows(store.read(alerts.BURSTS))} == {1}
    assert rows(store.read(OUT_OF_ORDER).drop("event_time")) == [earliest[:3]]
    assert "1 follows came out of order" in caplog.text


def test_events_are_deduplicated_within_input_partitions(spark):
    events_df = spark.range(0, 30_000, numPartitions=4).selectExpr(
        "if(id % 3 = 0, NULL, id) AS id"
    )
    assert deduplicate_within_batches(events_df).count() == 20_000 + 4


def test_follow_back_window_is_24_hours_across_dst_transitions(replay):
    def make_follow_back_pair(
        event_id: int, start: datetime, delay_hours: float
    ) -> list[Event]:
        end = start + timedelta(hours=delay_hours)
        return [
            Event(event_id, 1, 2, "add", start, start),
            Event(event_id + 1, 2, 1, "add", end, end),
        ]

    dst_start_events = make_follow_back_pair(
        10, datetime(2024, 3, 9, 12, tzinfo=timezone.utc), 23.5
    )
    dst_end_events = make_follow_back_pair(
        20, datetime(2024, 11, 2, 12, tzinfo=timezone.utc), 24.5
    )
    store = replay(alerts.flag_returned_follows, [dst_start_events, dst_end_events])
    assert rows(store.read(alerts.RETURNED_FOLLOWS)) == [(10, 11, 1, 2, 84_600)]


def expected_follow_backs(events) -> list[tuple]:
    sorted_events = sorted(
        on_time_follow_events(events),
        key=lambda event: (event.event_time, event.event_id),
    )
    return sorted(
        (
            x.event_id,
            y.event_id,
            x.src,
            x.dst,
            (y.event_time - x.event_time).total_seconds(),
        )
        for x, y in clique(sorted_events)
        if (x.src, x.dst) == (y.dst, y.src) and y.event_time - x.event_time <= DAY
    )


@pytest.mark.parametrize(
    "deliveries",
    [THREE_EVENT_BATCHES, THREE_EVENT_BATCHES[::-1]],
    ids=["in order", "reversed"],
)
def test_follow_backs_are_matched_exactly_once(replay, deliveries):
    store = replay(alerts.flag_returned_follows, deliveries)
    assert (
        rows(store.read(alerts.RETURNED_FOLLOWS)) == expected_follow_backs(EVENTS) != []
    )
    assert store.read(alerts.TIMELY_FOLLOWS).count() == len(
        on_time_follow_events([FUTURE_DATED_EVENT, *EVENTS])
    )
    assert not replay.progress.stateOperators


def test_new_hot_key_in_second_batch_is_distributed_across_tasks(replay, monkeypatch):
    def make_follow(event_id: int, event_time: datetime) -> Event:
        return Event(
            event_id, *[(1, 2), (2, 1)][event_id % 2], "add", event_time, event_time
        )

    old_events = [make_follow(-n, START_TIME - (n + 1) * DAY) for n in range(1, 6)]
    recent_event = make_follow(0, START_TIME)
    burst_events = [
        make_follow(n, START_TIME + timedelta(seconds=n % 3)) for n in range(1, 120)
    ]
    known_row_counts = []
    match_follow_backs = alerts._returned

    def count_and_match(new, known, reach):
        known_row_counts.append(known.count())
        return match_follow_backs(new, known, reach)

    monkeypatch.setattr(alerts, "_returned", count_and_match)
    store = replay(
        alerts.flag_returned_follows,
        [[*old_events, recent_event], burst_events],
        **CLUSTER_PLAN_CONF,
    )
    pairs_df = store.read(alerts.RETURNED_FOLLOWS)
    assert rows(pairs_df) == expected_follow_backs(
        [*old_events, recent_event, *burst_events]
    )
    rows_per_file = Counter(rows(pairs_df.select(F.input_file_name())))
    assert len(rows_per_file) >= 8 and max(rows_per_file.values()) < 60 * 60 / 4
    assert known_row_counts == [0, 1]


def test_stream_cannot_resume_without_checkpoint(spark, tmp_path):
    Store(spark, str(tmp_path / "root")).commit({}, batch_id=0)
    with pytest.raises(FileNotFoundError, match="cannot be resumed"):
        live_graph.count_triangles(
            read_event_stream(spark, str(tmp_path)), str(tmp_path / "root")
        )


def test_edge_files_are_ingested_incrementally(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    store_root = str(tmp_path / "root")
    rng = random.Random(5)
    input_dir.mkdir()
    expected_counts = Counter()
    # The invalid lines are synthetic test data.
    for name, invalid_line in (("monday", "from to"), ("tuesday", f"1 {2**64}")):
        arcs = [(rng.randrange(9), rng.randrange(9)) for _ in range(40)]
        expected_counts.update(tuple(sorted(arc)) for arc in arcs)
        (input_dir / name).write_text(
            "\n".join([invalid_line, "7", *(f"{a}\t{b} x" for a, b in arcs)])
        )
        backdate(input_dir / name, days=30 * (name == "tuesday"))
        assert cli.main(["stream", "edge-files", str(input_dir), store_root]) == 0
    store = Store(spark, store_root)
    assert {
        (a, b): n for a, b, n in rows(store.read(edge_files.EDGE_COUNTS))
    } == expected_counts
    assert store.read(edge_files.EDGE_COUNTS).count() == len(expected_counts)
    bad_lines = rows(store.read(edge_files.QUARANTINE))
    quarantined = [(Path(path).name, reason) for path, _, reason in bad_lines]
    assert quarantined == [("monday", "malformed"), ("tuesday", "overflow")]
