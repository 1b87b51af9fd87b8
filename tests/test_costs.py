"""Test shuffle volume, memory use and correctness on graphs too large for a single task."""

from __future__ import annotations

import random
import tracemalloc
from collections import Counter
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest

from tests import brute_force
from tests.comparison import assert_matches_sql, stages_run
from tests.conftest import create_isolated_session
from tests.samples import (
    ring_lattice,
    clique,
    frame,
    make_graph,
    make_dirty_arcs,
    rows,
    make_vertex_ids,
    write_tables,
)
from wedgework import Graph, settings
from wedgework.analytics import cohesion, motifs, propagation, suggestions
from wedgework.estimates import null_model, sketches
from wedgework.functions.hashing import hash_ids
from wedgework.learning import embeddings
from wedgework.operators import components
from wedgework.plans import groups


@pytest.fixture
def large(spark):
    """Create a session where a few thousand edges exceed the broadcast and per-task limits."""
    limits = {settings.TASK_ROWS: 4000, settings.HOT_KEY_ROWS: 60}
    return create_isolated_session(
        spark, {"spark.sql.autoBroadcastJoinThreshold": -1, **limits}
    )


def random_graph_with_hubs(num_vertices: int, num_edges: int) -> list[tuple[int, int]]:
    """Generate random edges plus two adjacent hubs linked to the same half of the vertices."""
    rng = random.Random(num_vertices)
    hub_edges = [
        (hub, vertex) for hub in (-1, -2) for vertex in range(0, num_vertices, 2)
    ]
    return [
        (-1, -2),
        *hub_edges,
        *(tuple(rng.sample(range(num_vertices), 2)) for _ in range(num_edges)),
    ]


def test_hash_ids_matches_spark_xxhash64(spark):
    ids = make_vertex_ids(12)
    hashed_df = frame(spark, zip(ids), "id long").selectExpr(
        "xxhash64(id, 7, -3L, 'axis_9')"
    )
    constants = (
        (7).to_bytes(4, "little"),
        (-3).to_bytes(8, "little", signed=True),
        b"axis_9",
    )
    assert [row[0] for row in hashed_df.collect()] == hash_ids(
        np.array(ids), *constants
    ).tolist()


def test_embeddings_shuffle_less_than_one_vector_per_arc(large):
    arcs = ring_lattice(2000, 5)
    with stages_run(large) as stages:
        assert (
            len(rows(embeddings.triangle_embeddings(make_graph(large, arcs)))) == 2000
        )
    assert sum(stage.bytes_shuffled for stage in stages) < 200 * 2 * len(arcs)


def test_embeddings_are_unchanged_by_hub_splitting(spark, cluster):
    unsplit, split = (
        dict(
            rows(embeddings.triangle_embeddings(make_graph(session, make_dirty_arcs())))
        )
        for session in (spark, cluster)
    )
    assert unsplit.keys() == split.keys()
    np.testing.assert_allclose(list(unsplit.values()), list(split.values()), atol=1e-4)


def test_core_numbers_shuffle_edges_only_for_initial_partitioning(large):
    arcs = random_graph_with_hubs(1500, 6000)
    with stages_run(large) as stages:
        cores = {
            vertex: k
            for vertex, _, k in rows(cohesion.core_numbers(make_graph(large, arcs)))
        }
    assert cores == brute_force.peeling_levels(brute_force.edges(arcs))
    assert sum(stage.rows_shuffled for stage in stages) < 6 * len(arcs)


def test_truss_numbers_shuffle_triangles_only_for_initial_partitioning(large):
    arcs = random_graph_with_hubs(150, 1800)
    triangles = [tuple(clique(vertices)) for vertices in brute_force.triangles(arcs)]
    levels = brute_force.peeling_levels(triangles)
    with stages_run(large) as stages:
        actual = rows(
            cohesion.truss_numbers(make_graph(large, [*arcs, (7, 7)], keep_loops=True))
        )
    edges = sorted([*brute_force.edges(arcs), (7, 7)])
    assert actual == [(*edge, levels.get(edge, 0) + 2) for edge in edges]
    assert sum(stage.rows_shuffled for stage in stages) < 12 * len(triangles)


def test_k_truss_counts_support_without_extra_shuffle(large):
    arcs = random_graph_with_hubs(150, 1800)
    triangles = [tuple(clique(vertices)) for vertices in brute_force.triangles(arcs)]
    levels = brute_force.peeling_levels(triangles)
    supports = Counter(
        e for edges in triangles if min(map(levels.get, edges)) >= 3 for e in edges
    )
    with stages_run(large) as stages:
        actual = rows(cohesion.k_truss(make_graph(large, arcs), 5))
    assert actual and actual == sorted(
        (*edge, support) for edge, support in supports.items()
    )
    assert sum(stage.rows_shuffled for stage in stages) < 12 * len(triangles)


def test_pagerank_iterations_do_not_shuffle_arcs(large, tmp_path):
    arcs = random_graph_with_hubs(150, 1800)
    input_dir = write_tables(tmp_path, {"follow_arcs": arcs})
    with stages_run(large) as stages:
        scores_df = groups.triangle_pagerank(large, input_dir)
        assert_matches_sql(scores_df, groups.TRIANGLE_PAGERANK_SQL, input_dir)
    assert sum(stage.rows_shuffled for stage in stages) < 10 * len(arcs)


def test_local_component_labeling_has_bounded_peak_memory():
    endpoints = np.random.default_rng(0).integers(400_000, size=(2, 400_000))
    batches = pa.table({"src": endpoints[0], "dst": endpoints[1]}).to_batches(10_000)
    tracemalloc.start()
    try:
        node_count = sum(
            map(len, components._label_local_components(0, False, iter(batches)))
        )
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert node_count == len(np.unique(endpoints))
    assert peak_bytes < 4 * endpoints.nbytes


def test_suggestions_prune_pairs_with_one_low_weight_common_neighbor(
    large, monkeypatch
):
    arcs = random_graph_with_hubs(600, 3000)
    candidates = []
    original_fn = suggestions.common_neighbors
    monkeypatch.setattr(
        suggestions,
        "common_neighbors",
        lambda *args: candidates.append(args[1]) or original_fn(*args),
    )
    actual = rows(
        suggestions.contact_suggestions(make_graph(large, arcs), per_vertex=600)
    )
    neighbors = brute_force.neighbors(arcs)
    scores = Counter()
    for adjacent in neighbors.values():
        scores.update(
            dict.fromkeys(permutations(adjacent, 2), 1_000_000 // len(adjacent))
        )
    expected = {
        (a, b): n
        for (a, b), n in scores.items()
        if n >= 200_000 and b not in neighbors[a]
    }
    assert {(vertex, other): score for vertex, _, other, score, _ in actual} == expected
    assert candidates[0].frame.count() < len(expected)


@pytest.mark.parametrize("sides", [("left", "right"), ("right", "left")])
def test_butterflies_are_counted_without_shuffling_endpoint_pairs(large, sides):
    rng = random.Random(1)
    edges = {(rng.randrange(400), rng.randrange(600)) for _ in range(12_000)}
    edges |= {(hub, other) for hub in (-1, -2) for other in range(300)}
    with stages_run(large) as stages:
        actual = rows(motifs.butterflies(frame(large, edges).toDF(*sides)))
    adjacency = np.zeros((402, 600), dtype=np.int64)
    adjacency[tuple(zip(*edges))] = 1
    common_counts = (
        adjacency @ adjacency.T if sides[0] == "left" else adjacency.T @ adjacency
    )
    np.fill_diagonal(common_counts, 0)
    expected = (common_counts * (common_counts - 1) // 2).sum(axis=1)
    assert len(actual) == len(expected) and all(
        n == expected[vertex] for vertex, _, n in actual
    )
    assert max(stage.rows_shuffled for stage in stages) <= 2 * len(edges)


def test_label_propagation_iterations_do_not_shuffle_arcs(large, tmp_path):
    arcs = [*ring_lattice(600, 3), *((-1, vertex) for vertex in range(0, 600, 3))]
    input_dir = write_tables(tmp_path, {"follow_arcs": arcs})
    with stages_run(large) as stages:
        labels_df = groups.triangle_label_propagation(large, input_dir)
        assert_matches_sql(labels_df, groups.TRIANGLE_LABEL_PROPAGATION_SQL, input_dir)
    assert sum(stage.rows_shuffled for stage in stages) < 11 * len(arcs)


def test_label_propagation_supports_string_ids(spark):
    arcs_df = frame(spark, clique("dcba") + clique("zyx"), "src string, dst string")
    labels_df = propagation.triangle_label_propagation(
        Graph.from_arcs(arcs_df), iterations=2
    )
    assert rows(labels_df) == [
        *((v, "a", 4) for v in "abcd"),
        *((v, "x", 3) for v in "xyz"),
    ]


def test_hub_sketches_are_not_shuffled_per_edge(spark):
    session = create_isolated_session(
        spark, {settings.BROADCAST_BYTES: 40_000, settings.HOT_KEY_ROWS: 1000}
    )
    rng = random.Random(2)
    arcs = [
        (vertex, -1 - hub) for vertex in range(5000) for hub in rng.sample(range(20), 4)
    ]
    with stages_run(session) as stages:
        actual = rows(sketches.approx_two_hop_reach(make_graph(session, arcs)))
    neighbors = brute_force.neighbors(arcs)
    assert [row[:2] for row in actual] == sorted(
        (v, len(adjacent)) for v, adjacent in neighbors.items()
    )
    for vertex, _, estimate in actual[:200]:
        reachable = neighbors[vertex].union(*map(neighbors.get, neighbors[vertex]))
        assert estimate == pytest.approx(len(reachable), rel=0.15)
    assert max(stage.bytes_shuffled for stage in stages) < 40 * len(arcs)


def test_rewiring_distributes_endpoint_sort_across_tasks(large):
    arcs = ring_lattice(4000, 5)
    with stages_run(large) as stages:
        assert sum(
            count for *_, count in rows(null_model.rewire(make_graph(large, arcs)))
        ) == len(arcs)
    sort_stages = [stage for stage in stages if stage.rows_read == 2 * len(arcs)]
    assert sort_stages and all(
        stage.rows_read / stage.tasks <= 2000 for stage in sort_stages
    )
