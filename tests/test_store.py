"""Test the table store, scratch tables, and the batch jobs that incrementally update stored results."""

from __future__ import annotations

import random
from datetime import timedelta

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests import brute_force
from tests.comparison import collect_plan_metrics
from tests.conftest import create_isolated_session
from tests.samples import (
    START_TIME,
    Event,
    clique,
    make_events_df,
    frame,
    make_dirty_arcs,
    make_dirty_events,
    rows,
)
from wedgework import settings
from wedgework.jobs import uploads
from wedgework.jobs.stored_graph import (
    ADJACENCY,
    ARCS,
    DEGREE_LOG,
    DEGREES,
    TOTALS,
    VERTEX_TRIANGLES,
    StoredGraph,
    batches_by_arrival,
)
from wedgework.operators.skew import JoinSide
from wedgework.sources import store as store_module
from wedgework.sources.scratch import eager_shuffle_cleanup, save, scratch_scope
from wedgework.sources.store import Store, Table
from wedgework.sources.tables import SCHEMAS

KEYED_TABLE = Table("keyed", "id long, value long", ("id",))
LOG_TABLE = Table("log", "id long, value long")


def make_changes_df(spark, *records):
    return frame(spark, records, "id long, value long, deleted boolean")


def test_scratch_tables_use_session_checkpoint_dir(spark, tmp_path):
    conf = {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": False}
    session = create_isolated_session(spark, conf | {"spark.checkpoint.dir": tmp_path})
    saved = save(session.range(10), largest=F.max("id"))
    assert (saved.rows, saved.metrics) == (10, {"largest": 9})
    assert all(str(tmp_path) in path for path in saved.frame.inputFiles())


def test_scratch_tables_leave_session_config_unchanged(spark):
    original_config = spark.conf.getAll, spark.sparkContext.getCheckpointDir()
    with eager_shuffle_cleanup(spark):
        save(spark.range(3).distinct())
    assert (spark.conf.getAll, spark.sparkContext.getCheckpointDir()) == original_config


def test_scratch_scope_deletes_only_its_own_tables(spark):
    outer_table = save(spark.range(3))
    with scratch_scope(spark):
        original = save(spark.range(3))
        replacement = original.replace(original.frame.union(outer_table.frame))
        assert (original.folder.exists(), replacement.frame.count()) == (False, 6)
    assert (replacement.folder.exists(), outer_table.frame.count()) == (False, 3)


def test_compaction_merges_small_deltas_without_rewriting_base(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(store_module, "MAX_FOLDERS", 3)
    store = Store(spark, str(tmp_path))
    store.commit({KEYED_TABLE: spark.range(100).selectExpr("id", "0 AS value")})
    for change in [(1, None, True), (2, 5, False), (3, 6, False)]:
        store.commit({KEYED_TABLE: make_changes_df(spark, change)})
    assert rows(store.read(KEYED_TABLE))[:4] == [(0, 0), (2, 5), (3, 6), (4, 0)]
    assert [int(path.split("/")[-1][:10]) for path in store.unused_folders()] == [1, 2]


def test_small_lookup_prunes_buckets_regardless_of_delta_size(spark, tmp_path):
    session = create_isolated_session(
        spark, {settings.BROADCAST_BYTES: 10_000, settings.TASK_ROWS: 2000}
    )
    table = Table("t", KEYED_TABLE.schema, KEYED_TABLE.key, vertex="id")
    store = Store(session, str(tmp_path))
    store.commit({table: session.range(16_000).selectExpr("id", "0 AS value")})
    store.commit(
        {table: session.range(4000).selectExpr("id", "1 AS value", "id = 8 AS deleted")}
    )
    store.commit({table: make_changes_df(session, (9, 2, False))})
    assert (
        max(collect_plan_metrics(store.read(table), "shuffleRecordsWritten")) > 16_000
    )

    keys_df = frame(session, [(7,), (8,), (9,), (12_345,), (-1,)], "id long")
    matched_df = store.view(table).matching(JoinSide.at_most(keys_df, 5))
    assert rows(matched_df) == [(7, 1), (9, 2), (12_345, 0)]
    assert collect_plan_metrics(matched_df, "shuffleRecordsWritten") == [8]
    assert len(list(tmp_path.glob("t/*/bucket=*"))) == 32 + 8
    assert (
        sum(collect_plan_metrics(matched_df, "numFiles"))
        < len(store.read(table).inputFiles()) / 3
    )
    assert store.unused_folders() == []


def test_commits_upsert_delete_and_append(either, tmp_path, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_FOLDERS", 3)
    rng, store, expected_state, expected_log = (
        random.Random(1),
        Store(either, str(tmp_path)),
        {},
        [],
    )
    assert rows(store.read(KEYED_TABLE)) == []
    for version in range(7):
        batch = [(key, version, rng.random() < 0.3) for key in rng.sample(range(8), 4)]
        store.commit(
            {
                KEYED_TABLE: make_changes_df(either, *batch),
                LOG_TABLE: make_changes_df(either, (0, version, False)),
            }
        )
        expected_log.append((0, version))
        expected_state |= {
            key: None if deleted else value for key, value, deleted in batch
        }
        reopened = Store(either, str(tmp_path))
        assert reopened.version == version
        active_rows = sorted(
            (key, value) for key, value in expected_state.items() if value is not None
        )
        assert rows(reopened.read(KEYED_TABLE)) == active_rows
    assert rows(reopened.read(LOG_TABLE)) == expected_log


def test_failed_commit_leaves_tables_unchanged(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    store.commit({KEYED_TABLE: make_changes_df(spark, (1, 1, False))})
    failing_df = spark.range(1).select(
        "id", F.raise_error(F.lit("stopped")).alias("value")
    )
    with pytest.raises(PySparkException):
        store.commit(
            {KEYED_TABLE: make_changes_df(spark, (1, 2, False)), LOG_TABLE: failing_df}
        )
    reopened = Store(spark, str(tmp_path))
    assert rows(reopened.read(KEYED_TABLE)) == [(1, 1)]
    reopened.commit({KEYED_TABLE: make_changes_df(spark, (1, 3, False))})
    assert rows(reopened.read(KEYED_TABLE)) == [(1, 3)]


def test_commit_rejects_row_count_mismatch(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    with pytest.raises(ValueError, match="wrote 1 rows to log instead of 2"):
        store.commit(
            {LOG_TABLE: make_changes_df(spark, (1, 1, False))},
            expected_rows={LOG_TABLE: 2},
        )
    assert Store(spark, str(tmp_path)).version == -1


def test_concurrent_commit_of_same_version_is_rejected(spark, tmp_path):
    first_writer = Store(spark, str(tmp_path))
    second_writer = Store(spark, str(tmp_path))
    first_writer.commit({KEYED_TABLE: make_changes_df(spark, (1, 1, False))})
    with pytest.raises(FileExistsError):
        second_writer.commit({KEYED_TABLE: make_changes_df(spark, (1, 2, False))})


def test_out_of_order_batches_update_all_tables(spark, tmp_path):
    # Mimic a real cluster: batches are small enough to broadcast and the stored graph is bucketed.
    session = create_isolated_session(
        spark, {settings.BROADCAST_BYTES: 12_000, settings.TASK_ROWS: 600}
    )
    crawl = make_dirty_arcs(size=600)
    events = make_dirty_events(count=120)
    random.Random(3).shuffle(events)
    graph = StoredGraph(
        Store(session, str(tmp_path)), [TOTALS, VERTEX_TRIANGLES, DEGREE_LOG]
    )
    graph.load_crawl(frame(session, crawl))
    prev_triangles = brute_force.triangles(crawl)
    for end in (70, 140):
        graph.apply_events(make_events_df(session, events[end - 70 : end]))
        arcs = brute_force.replay_edge_events(crawl, events[:end])
        triangles = brute_force.triangles(arcs)
        assert {
            (src, dst): last_event for src, dst, last_event in rows(graph.arcs())
        } == arcs
        assert dict(rows(graph.store.read(DEGREES))) == brute_force.degrees(
            arcs, loops=True
        )
        assert dict(
            rows(graph.store.read(VERTEX_TRIANGLES))
        ) == brute_force.vertex_triangles(arcs)
        expected_sets = (
            brute_force.edges(arcs),
            triangles,
            triangles - prev_triangles,
            prev_triangles - triangles,
        )
        assert rows(graph.totals()) == [tuple(map(len, expected_sets))]
        prev_triangles = triangles

    reopened = StoredGraph(Store(session, str(tmp_path)))
    reopened.load_crawl(frame(session, crawl))
    reopened.apply_events(make_events_df(session, events[:70]))
    assert Store(session, str(tmp_path)).version == 2


def test_late_add_does_not_override_newer_remove(spark, tmp_path):
    next_day = START_TIME + timedelta(days=1)
    graph = StoredGraph(Store(spark, str(tmp_path)), [ARCS])
    graph.load_crawl(frame(spark, [(1, 2), (2, 1)]))
    graph.apply_events(
        make_events_df(spark, [Event(5, 1, 2, "remove", next_day, next_day)])
    )
    stale_events = [
        Event(9, 1, 2, "add", START_TIME, next_day),
        Event(4, 1, 2, "add", next_day, next_day),
    ]
    graph.apply_events(make_events_df(spark, stale_events))
    assert rows(graph.arcs()) == [(2, 1, None)]


def test_table_cannot_be_added_after_initial_load(spark, tmp_path):
    StoredGraph(Store(spark, str(tmp_path)), [ARCS]).load_crawl(
        frame(spark, clique([1, 2, 3]))
    )
    with pytest.raises(ValueError, match="started without degrees"):
        StoredGraph(Store(spark, str(tmp_path)), [DEGREES])


def test_event_and_append_only_updates_cannot_be_mixed(spark, tmp_path):
    event_graph = StoredGraph(Store(spark, str(tmp_path / "arcs")), [ARCS])
    event_graph.load_crawl(frame(spark, [(1, 2)]))
    with pytest.raises(ValueError, match="needs events"):
        event_graph.additions(frame(spark, [(2, 3)]))
    append_only_graph = StoredGraph(Store(spark, str(tmp_path / "edges")), [ADJACENCY])
    append_only_graph.store.commit(append_only_graph.additions(frame(spark, [(1, 2)])))
    with pytest.raises(ValueError, match="keeps no arcs"):
        append_only_graph.apply_events(make_events_df(spark, make_dirty_events()))


def test_batches_by_arrival_contain_each_event_exactly_once(spark):
    events_df = make_events_df(spark, make_dirty_events()).select(
        "arrived_at", "event_id"
    )
    batches = [rows(batch_df) for batch_df in batches_by_arrival(events_df, 3)]
    assert len(batches) == 3
    assert sum(batches, []) == rows(events_df)


def test_reloading_upload_replaces_its_rows(either, tmp_path):
    def load_lines(*lines):
        uploads.load_uploads(frame(either, lines, SCHEMAS["upload_lines"]), store)
        return rows(store.read(uploads.LOADED_EDGES)), rows(
            store.read(uploads.QUARANTINE)
        )

    store = Store(either, str(tmp_path))
    # The invalid lines are synthetic test data.
    edges, quarantine = load_lines(
        (1, 7, "1 2"), (2, 7, "a b"), (3, 8, "3 4"), (4, 9, "5 6"), (5, 9, "")
    )
    assert edges == [(1, 7, 1, 2), (3, 8, 3, 4), (4, 9, 5, 6)]
    assert quarantine == [(2, 7, "a b", "malformed")]
    edges, quarantine = load_lines((6, 7, "8 9"), (7, 7, "9 9"), (8, 9, f"1 {2**63}"))
    assert edges == [(3, 8, 3, 4), (6, 7, 8, 9), (7, 7, 9, 9)]
    assert quarantine == [(8, 9, f"1 {2**63}", "overflow")]
