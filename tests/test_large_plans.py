"""Test that plans limit data movement when a graph or update batch is too large to broadcast."""

from __future__ import annotations

import random
from collections import Counter
from datetime import timedelta
from itertools import combinations

import pytest
from pyspark.sql import DataFrameWriter

from tests import brute_force
from tests.comparison import assert_matches_sql, stages_run
from tests.conftest import create_isolated_session
from tests.samples import (
    START_TIME,
    Event,
    ring_lattice,
    make_events_df,
    frame,
    make_graph,
    rows,
    write_tables,
)
from wedgework import Graph, settings
from wedgework.analytics import communities, lifetimes, motifs, partitioning
from wedgework.jobs.stored_graph import ADJACENCY, TOTALS, VERTEX_TRIANGLES, StoredGraph
from wedgework.operators import blocks, components
from wedgework.operators.forward_index import ForwardIndex
from wedgework.operators.neighbors import common_neighbors
from wedgework.operators.skew import JoinSide
from wedgework.plans import groups
from wedgework.sources.store import Store


@pytest.fixture
def large(spark):
    """Create a session where a few thousand edges exceed the broadcast and per-task limits."""
    limits = {
        settings.TASK_ROWS: 4000,
        settings.HOT_KEY_ROWS: 60,
        settings.BROADCAST_BYTES: 4000,
    }
    return create_isolated_session(
        spark, {"spark.sql.autoBroadcastJoinThreshold": 1, **limits}
    )


@pytest.fixture
def values_sent(monkeypatch) -> list[int]:
    """Record how many non-hub values are sent per step in each iterative run over blocks."""
    sent_counts = []
    original_step = blocks.Blocks.step

    def spy_on_step(self, rule, state, ending=None):
        if state is None:
            sent_counts.append(
                sum(
                    len(blocks._unpack_arrays(row.data)[2])
                    for row in self.routes.collect()
                )
            )
        return original_step(self, rule, state, ending)

    monkeypatch.setattr(blocks.Blocks, "step", spy_on_step)
    return sent_counts


def make_hub_triangle_edges(size: int) -> list[tuple[int, int]]:
    hub_edges = [(-hub, vertex) for hub in range(1, 7) for vertex in range(size)]
    return [*hub_edges, *((vertex, vertex + 1) for vertex in range(0, size, 2))]


def test_pagerank_sends_no_extra_scores_for_hub_edges(large, values_sent, tmp_path):
    input_dir = write_tables(tmp_path, {"follow_arcs": make_hub_triangle_edges(500)})
    scores_df = groups.triangle_pagerank(large, input_dir)
    assert_matches_sql(scores_df, groups.TRIANGLE_PAGERANK_SQL, input_dir)
    assert max(values_sent) <= 2 * 500


@pytest.mark.parametrize("id_type", ["long", "string"])
def test_shard_refinement_does_not_shuffle_edges(large, id_type):
    arcs, rows_shuffled = ring_lattice(200, 30), []
    arcs_df = frame(large, arcs).selectExpr(
        *(f"cast({column} AS {id_type})" for column in ("src", "dst"))
    )
    for refinements in (0, 1):
        with stages_run(large) as stages:
            shards_df = partitioning.triangle_cut_partition(
                Graph.from_arcs(arcs_df), 4, grouping_steps=1, refinements=refinements
            )
            shard_by_vertex = {int(vertex): shard for vertex, shard in rows(shards_df)}
        assert Counter(shard_by_vertex.values()) == dict.fromkeys(range(4), 50)
        rows_shuffled.append(sum(stage.rows_shuffled for stage in stages))
    assert rows_shuffled[1] - rows_shuffled[0] < len(arcs)


def test_large_batch_limits_shuffle_of_stored_graph(large, tmp_path):
    arcs = ring_lattice(2000, 8)
    stored_graph = StoredGraph(Store(large, str(tmp_path)), [VERTEX_TRIANGLES])
    stored_graph.load_crawl(frame(large, arcs))
    added = [(v, v + 9) for v in range(0, 1800, 9)]
    removed = arcs[::80]
    changes = [(*arc, "add") for arc in added] + [(*arc, "remove") for arc in removed]
    events = [
        Event(event_id, *change, START_TIME, START_TIME)
        for event_id, change in enumerate(changes)
    ]
    stored_graph.apply_events(make_events_df(large, events[::2]))
    with stages_run(large) as stages:
        stored_graph.apply_events(make_events_df(large, events[1::2]))
    triangles = brute_force.triangles([*set(arcs) - set(removed), *added])
    expected = Counter(vertex for triangle in triangles for vertex in triangle)
    assert dict(rows(stored_graph.store.read(VERTEX_TRIANGLES))) == expected
    assert sum(stage.rows_shuffled for stage in stages) < 5 * len(arcs)


def test_label_propagation_sends_no_extra_labels_for_hub_edges(
    large, values_sent, tmp_path
):
    input_dir = write_tables(tmp_path, {"follow_arcs": make_hub_triangle_edges(500)})
    labels_df = groups.triangle_label_propagation(large, input_dir)
    assert_matches_sql(labels_df, groups.TRIANGLE_LABEL_PROPAGATION_SQL, input_dir)
    assert max(values_sent) <= 2 * 500


def test_common_neighbors_shuffles_full_adjacency_at_most_once(large):
    arcs = [
        *ring_lattice(1000, 3),
        *((hub, vertex) for hub in (-1, 5000) for vertex in range(0, 1000, 2)),
    ]
    arcs.append((-1, 5000))
    edges = brute_force.edges(arcs)
    neighbors = brute_force.neighbors(arcs)
    graph = Graph.from_edges(
        frame(large, edges).selectExpr("*", "src src_mark", "dst dst_mark")
    )
    pairs = [(-1, vertex) for vertex in range(300)] + [(v, v + 4) for v in range(300)]
    with stages_run(large) as stages:
        actual = common_neighbors(
            graph, JoinSide.at_most(frame(large, pairs), len(pairs))
        ).collect()
    assert sorted((*sorted((row.src, row.dst)), row.via) for row in actual) == sorted(
        (src, dst, via) for src, dst in pairs for via in neighbors[src] & neighbors[dst]
    )
    assert all(
        (r.src_link, r.dst_link) == ((r.src, r.via), (r.dst, r.via)) for r in actual
    )
    assert sum(stage.rows_shuffled >= 2 * len(edges) for stage in stages) <= 1


def test_large_crawl_is_written_once(large, tmp_path, monkeypatch):
    arcs = ring_lattice(2000, 3)
    written_paths = []
    original_parquet = DataFrameWriter.parquet
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda writer, path: written_paths.append(path)
        or original_parquet(writer, path),
    )
    stored_graph = StoredGraph(Store(large, str(tmp_path)), [TOTALS])
    stored_graph.load_crawl(frame(large, [*arcs, (1, 0), (7, 7), (7, 7), (None, 3)]))
    assert rows(stored_graph.totals()) == [
        (len(arcs), len(brute_force.triangles(arcs)), 0, 0)
    ]
    assert stored_graph.store.read(ADJACENCY).count() == 2 * len(arcs) + 1
    for name in ("arcs", "adjacency"):
        assert any((tmp_path / name).glob("*/bucket=*"))
        assert sum(f"{tmp_path}/{name}/" in path for path in written_paths) == 1


@pytest.fixture
def links_per_task(monkeypatch) -> list[float]:
    """Record the average number of edges per task in each component merge pass."""
    task_loads = []
    original_merge = components._merge_within_tasks

    def spy_on_merge(links, *args):
        merged_df = original_merge(links, *args)
        task_loads.append(links.rows / merged_df.rdd.getNumPartitions())
        return merged_df

    monkeypatch.setattr(components, "_merge_within_tasks", spy_on_merge)
    return task_loads


def test_triangle_communities_fit_edges_and_endpoints_in_task_limit(
    large, links_per_task
):
    actual = rows(
        communities.triangle_communities(make_graph(large, ring_lattice(1800, 2)))
    )
    assert {row[2:] for row in actual} == {(0, 1, 3600)}
    assert 3 * max(links_per_task) <= settings.task_rows(large)


def test_motifs_are_counted_without_joining_degrees_or_supports_to_edges(large):
    arcs = ring_lattice(1000, 5)
    with stages_run(large) as stages:
        actual = dict(rows(motifs.four_vertex_motifs(make_graph(large, arcs))))
    motif_names = {
        (3, 2): "path",
        (4, 3): "tailed_triangle",
        (5, 3): "diamond",
        (6, 3): "clique",
    }
    expected = Counter(star=0, cycle=0)
    for other_vertices in combinations(range(1, 16), 3):
        edges = [(a, b) for a, b in combinations((0, *other_vertices), 2) if b - a <= 5]
        degrees = Counter(vertex for edge in edges for vertex in edge)
        if len(degrees) == 4 and len(edges) >= 3:
            expected[motif_names[len(edges), max(degrees.values())]] += 1000
    assert actual == expected
    assert sum(stage.rows_shuffled >= len(arcs) for stage in stages) <= 4


def test_dense_triangle_count_is_exact_and_shuffles_few_bytes_per_wedge(large):
    large.conf.set("spark.sql.shuffle.partitions", "64")
    large.conf.unset(settings.TASK_ROWS)
    large.conf.unset(settings.HOT_KEY_ROWS)
    rng = random.Random(3)
    ids = [rng.getrandbits(63) for _ in range(2000)]
    arcs = [tuple(rng.sample(ids, 2)) for _ in range(80_000)]
    index = ForwardIndex.of(make_graph(large, arcs))
    neighbors = brute_force.neighbors(arcs)
    with stages_run(large) as stages:
        triangle_count = index.count().first().triangles
    assert 3 * triangle_count == sum(
        len(neighbors[src] & neighbors[dst]) for src, dst in brute_force.edges(arcs)
    )
    assert max(stage.bytes_shuffled for stage in stages) < 3.5 * index.wedge_count


def test_ego_circles_fit_edges_and_endpoints_in_task_limit(large, links_per_task):
    actual = rows(communities.ego_circles(make_graph(large, ring_lattice(1200, 2))))
    assert actual == [(vertex, 4, 1, 4) for vertex in range(1200)]
    assert 3 * max(links_per_task) <= settings.task_rows(large)


def test_connected_components_fit_edges_and_endpoints_in_task_limit(
    large, links_per_task
):
    actual = rows(
        communities.connected_components(make_graph(large, ring_lattice(1800, 2)))
    )
    assert actual == [(vertex, 0, 1800, 1800) for vertex in range(1800)]
    assert 3 * max(links_per_task) <= settings.task_rows(large)


def test_triangle_spans_shuffle_unchanged_edges_only_to_build_index(large):
    pre_epoch, day1, day2, day3 = (
        START_TIME + timedelta(days=days) for days in (-30_000, 1, 2, 3)
    )
    spans = {edge: [(None, None)] for edge in brute_force.edges(ring_lattice(2000, 2))}
    spans[10, 11], spans[10, 12] = [(None, day1), (day2, None)], [(pre_epoch, None)]
    spans[11, 12], spans[12, 13] = [(None, day3)], [(day1, day2)]
    history_df = frame(
        large,
        [
            (*edge, n, *span)
            for edge, edge_spans in spans.items()
            for n, span in enumerate(edge_spans, 1)
        ],
        "src long, dst long, span_no long, formed_at timestamp, broken_at timestamp",
    )
    with stages_run(large) as stages:
        actual = lifetimes.triangle_spans(history_df).toArrow().to_pylist()
    assert len(actual) == 2002
    assert {
        tuple(row.values()) for row in actual if row["formed_at"] or row["broken_at"]
    } == {
        (9, 10, 11, 1, None, day1),
        (9, 10, 11, 2, day2, None),
        (10, 11, 12, 1, pre_epoch, day1),
        (10, 11, 12, 2, day2, day3),
        (11, 12, 13, 1, day1, day2),
        (12, 13, 14, 1, day1, day2),
    }
    assert sum(stage.rows_shuffled >= len(spans) for stage in stages) == 1
