"""Test the core operators against known results and a brute-force reference."""

from __future__ import annotations

import math
import random
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import wedgework as ww
from tests import brute_force, samples
from tests.comparison import collect_plan_metrics
from tests.samples import (
    HIGHEST,
    DISCONNECTED_ARCS,
    LOWEST,
    WIDE,
    clique,
    frame,
    make_graph,
    make_dirty_arcs,
    rows,
)
from wedgework.operators import forward_index
from wedgework.operators.neighbors import common_neighbors
from wedgework.operators.skew import JoinSide

TRIANGLE = clique([1, 2, 3])

KNOWN_COUNTS = {
    "empty": ([], 0),
    "islands": (DISCONNECTED_ARCS, 7),
    "open square": ([(1, 2), (2, 3), (3, 4), (4, 1)], 0),
    "star": ([(0, leaf) for leaf in range(1, 101)], 0),
    "equal degrees and negative ids": (clique(range(-2, 3)), 10),
    "loops": ([*TRIANGLE, (1, 1), (3, 3)], 1),
    "null ends": ([*TRIANGLE, (1, None), (None, 2), (None, None)], 1),
    "ids at the limits": (clique([LOWEST, WIDE + 1, HIGHEST]), 1),
    "ids equal in 32 bits": (
        [(a, WIDE + b) for a in (1, 9) for b in (2, 3)] + [(2, 3)],
        0,
    ),
}


@pytest.mark.parametrize("order", ["degree", "id"])
@pytest.mark.parametrize("case", KNOWN_COUNTS)
def test_triangle_count_matches_known_counts(spark, case, order):
    arcs, expected = KNOWN_COUNTS[case]
    assert rows(ww.triangle_count(frame(spark, arcs), order)) == [(expected,)]


def test_rejects_unknown_order(spark):
    with pytest.raises(ValueError, match="order"):
        ww.triangle_count(frame(spark, TRIANGLE), "name")


def test_operators_compose_step_by_step(spark):
    arcs = frame(spark, DISCONNECTED_ARCS)
    assert ww.symmetrize(arcs).count() == 60
    assert ww.dedup_edges(ww.canonicalize(arcs)).count() == 19

    adjacency = arcs.transform(ww.symmetrize).transform(ww.dedup_edges)
    degrees = ww.degrees(adjacency)
    assert dict(rows(degrees)) == brute_force.degrees(DISCONNECTED_ARCS)

    annotated = ww.with_degree(
        ww.with_degree(adjacency, degrees, "src"), degrees, "dst"
    )
    assert rows(annotated) == rows(ww.degree_edges(arcs))

    graph = make_graph(spark, DISCONNECTED_ARCS)
    closed = ww.close_wedges(ww.wedges(ww.orient_by_degree(annotated)), graph)
    expected = [
        (0, 1, 2),
        (3, 0, 1),
        (4, 5, 6),
        (5, 2, 6),
        (8, 7, 10),
        (9, 12, 13),
        (11, 12, 13),
    ]
    assert rows(closed) == rows(ww.list_triangles(graph)) == expected
    assert ww.wedges(graph.edges).count() == 11

    per_edge = ww.closed_wedges_per_edge(closed, graph)
    assert sorted(count for *_, count in rows(per_edge)) == [0] * 13 + [1] * 5 + [2]
    assert rows(ww.total_triangles(per_edge)) == [(7,)]


def test_self_loop_yields_one_row_and_adds_one_to_degree(spark):
    annotated = rows(ww.degree_edges(frame(spark, [*TRIANGLE, (1, 1), (1, 1)])))
    assert len(annotated) == 7
    assert annotated[:3] == [(1, 1, 3, 3), (1, 2, 3, 2), (1, 3, 3, 2)]


def test_null_endpoint_does_not_become_self_loop(spark):
    assert rows(ww.canonicalize(frame(spark, [(1, None), (None, 2), (4, 3)]))) == [
        (3, 4)
    ]


def test_paired_columns_are_swapped_with_endpoints(spark):
    edges = frame(
        spark,
        [(2, 1, 20, 10, 7)],
        "src long, dst long, src_x int, dst_x int, src_y int",
    )
    assert rows(ww.canonicalize(edges)) == [(1, 2, 10, 20, 7)]
    assert rows(ww.symmetrize(edges)) == [(1, 2, 10, 20, 7), (2, 1, 20, 10, 7)]


def test_duplicate_annotated_edges_do_not_affect_count(either):
    arcs = make_dirty_arcs()
    annotated = ww.degree_edges(frame(either, arcs))
    expected = [(len(brute_force.triangles(arcs)),)]
    assert rows(ww.triangle_count(annotated.union(annotated))) == expected
    assert rows(ww.count_by_stated_degrees(annotated.union(annotated))) == expected


@pytest.mark.parametrize(
    ("arcs", "expected"),
    [
        pytest.param([(1, 2), (2, 3), (3, 1)], 0, id="in a circle"),
        pytest.param([(1, 2), (2, 1), (1, 3), (2, 3)], 2, id="one edge both ways"),
        pytest.param(TRIANGLE + clique([3, 2, 1]), 3, id="all edges both ways"),
    ],
)
def test_conflicting_stated_degrees_are_used_without_validation(spark, arcs, expected):
    records = [(src, dst, 1, 2) for src, dst in arcs] + [(3, 2, 9, 1), (1, 1, 1, 2)]
    annotated = frame(
        spark, records, "src long, dst long, src_degree long, dst_degree long"
    )
    assert rows(ww.count_by_stated_degrees(annotated)) == [(expected,)]


ENDPOINT_STRATEGY = st.sampled_from(
    [LOWEST, -1, 0, 1, 2, WIDE + 1, WIDE + 2, HIGHEST, None]
)


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(
    arcs=st.lists(
        st.tuples(ENDPOINT_STRATEGY, ENDPOINT_STRATEGY), min_size=15, max_size=60
    )
)
def test_random_multigraph_matches_brute_force(spark, arcs):
    for order in ("degree", "id"):
        actual = ww.triangle_count(frame(spark, arcs), order)
        assert rows(actual) == [(len(brute_force.triangles(arcs)),)]


@settings(max_examples=4, deadline=None, derandomize=True, database=None)
@given(seed=st.integers())
def test_scoped_multigraphs_match_brute_force(spark, seed):
    rng = random.Random(seed)
    endpoints = [*samples.make_vertex_ids(10), None]
    graphs = [
        [rng.choices(endpoints, k=2) for _ in range(size % 70)] for size in range(280)
    ]
    scoped_arcs = [
        (graph_id, *arc) for graph_id, arcs in enumerate(graphs) for arc in arcs
    ]
    arcs = frame(spark, scoped_arcs, "number int, src long, dst long")
    counts = dict(
        rows(ww.ForwardIndex.of(ww.Graph.from_arcs(arcs, scope=["number"])).count())
    )
    expected = [len(brute_force.triangles(arcs)) for arcs in graphs]
    assert [counts.get(graph_id, 0) for graph_id in range(len(graphs))] == expected


@pytest.fixture
def built_lists(monkeypatch) -> list:
    """Capture the query for each forward index built during the test."""
    queries, original_save = [], forward_index.save

    def spy_save(df, **metrics):
        queries.append(df)
        return original_save(df, **metrics)

    monkeypatch.setattr(forward_index, "save", spy_save)
    return queries


@pytest.mark.parametrize("order", ["degree", "id"])
def test_hot_edge_is_deduplicated_before_shuffle(spark, built_lists, order):
    endpoint_exprs = "if(id % 3 = 0, 1, id) AS src", "if(id % 3 = 0, 3, id + 1) AS dst"
    arcs = spark.range(0, 90_000, numPartitions=6).selectExpr(*endpoint_exprs)
    assert rows(ww.triangle_count(arcs, order)) == [(1,)]
    assert collect_plan_metrics(built_lists[0], "shuffleRecordsWritten") == [60_000 + 5]


def test_id_order_does_not_enumerate_hub_neighbor_pairs(spark, built_lists):
    wheel = spark.range(1, 20_001).selectExpr(
        "id AS src", "explode(array(0, id + 1)) AS dst"
    )
    assert rows(ww.triangle_count(wheel, "id")) == [(19_999,)]
    assert built_lists[0].agg(F.max(F.size("neighbors"))).first()[0] == 2


def test_wedge_count_stays_linear_with_low_id_hub(spark):
    size = 30_000
    ring = spark.range(1, size + 1).selectExpr(
        "id AS src", f"explode(array(0, id % {size} + 1, (id + 1) % {size} + 1)) AS dst"
    )
    index = ww.ForwardIndex.of(ww.Graph.from_arcs(ring))
    assert index.frame.agg(F.max(F.size("neighbors"))).first()[0] <= 5
    assert index.wedge_count < 4 * size
    assert rows(index.count()) == [(3 * size,)]


def test_counts_triangles_in_complete_graph(spark):
    assert rows(ww.triangle_count(frame(spark, clique(range(150))))) == [
        (math.comb(150, 3),)
    ]


def test_triangles_include_edge_attributes(either):
    weights = {edge: n for n, edge in enumerate(brute_force.edges(make_dirty_arcs()))}
    edges = frame(
        either, [(*e, n) for e, n in weights.items()], "src long, dst long, n int"
    )
    actual = ww.ForwardIndex.of(ww.Graph.from_edges(edges), ["n"]).triangles().collect()
    assert sorted(tuple(sorted(row[:3])) for row in actual) == sorted(
        brute_force.triangles(weights)
    )
    for row in actual:
        for x, y in combinations("abc", 2):
            assert row[x + y].n == weights[tuple(sorted((row[x], row[y])))]


def test_neighbor_pages_are_full_and_sorted(either):
    arcs = make_dirty_arcs()
    expected = [
        (vertex, start // 3, sorted(neighbors)[start : start + 3])
        for vertex, neighbors in brute_force.neighbors(arcs, loops=True).items()
        for start in range(0, len(neighbors), 3)
    ]
    assert rows(
        ww.neighbor_sets(make_graph(either, arcs, keep_loops=True), 3)
    ) == sorted(expected)


def test_common_neighbors_match_brute_force_for_all_pairs(either):
    arcs = make_dirty_arcs()
    neighbors = brute_force.neighbors(arcs) | {404: set()}
    pairs = clique(sorted(neighbors))
    actual = common_neighbors(
        make_graph(either, arcs), JoinSide.at_most(frame(either, pairs), len(pairs))
    )
    expected = [(a, b, via) for a, b in pairs for via in neighbors[a] & neighbors[b]]
    assert rows(ww.canonicalize(actual).select("src", "dst", "via")) == sorted(expected)
