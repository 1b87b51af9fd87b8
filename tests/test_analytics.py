"""Compare graph analytics with brute force on inputs that stress their optimizations."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations, pairwise, product

import pytest

from tests import brute_force
from tests.conftest import create_isolated_session
from tests.samples import (
    START_TIME,
    clique,
    make_events_df,
    frame,
    make_graph,
    make_dirty_arcs,
    make_dirty_events,
    rows,
    make_vertex_ids,
)
from wedgework import Graph, settings
from wedgework.analytics import (
    baskets,
    cliques,
    cohesion,
    lifetimes,
    motifs,
    partitioning,
    suggestions,
)
from wedgework.analytics.degree_structure import degree_assortativity
from wedgework.analytics.mentions import heaviest_triangles
from wedgework.analytics.temporal_cycles import temporal_cycles
from wedgework.functions.numbers import WIDE_INTEGER_TYPE, choose_three, choose_two
from wedgework.operators import peeling
from wedgework.operators.components import component_labels
from wedgework.sources.scratch import save

# A connected graph on four vertices is uniquely identified by its degree sequence.
MOTIFS = {
    (1, 1, 2, 2): "path",
    (1, 1, 1, 3): "star",
    (2, 2, 2, 2): "cycle",
    (1, 2, 2, 3): "tailed_triangle",
    (2, 2, 3, 3): "diamond",
    (3, 3, 3, 3): "clique",
}


def random_graph(seed: int, size: int, density: float) -> list[tuple[int, int]]:
    rng = random.Random(seed)
    return [pair for pair in clique(make_vertex_ids(size)) if rng.random() < density]


def test_binomials_are_exact_beyond_64_bits(spark):
    sizes = [*range(9), *range(10**12, 10**12 + 6)]
    result_df = frame(spark, [(n,) for n in sizes], "n long").select(
        "n", choose_two("n", WIDE_INTEGER_TYPE), choose_three("n")
    )
    assert rows(result_df) == [(n, math.comb(n, 2), math.comb(n, 3)) for n in sizes]


def test_four_vertex_motifs(either):
    arcs = make_dirty_arcs(size=24)
    neighbors = brute_force.neighbors(arcs)
    sequence_counts = Counter(
        tuple(sorted(len(neighbors[vertex] & set(subset)) for vertex in subset))
        for subset in combinations(neighbors, 4)
    )
    expected = {name: sequence_counts[degrees] for degrees, name in MOTIFS.items()}
    assert dict(rows(motifs.four_vertex_motifs(make_graph(either, arcs)))) == expected


def test_butterflies_with_hub_on_each_side(either):
    rng, ids = random.Random(2), make_vertex_ids(14)
    edges = {pair for pair in product(ids, ids) if 0 in pair or rng.random() < 0.25}
    counts = Counter()
    for left_pair, right_pair in product(clique(ids), clique(ids)):
        if edges.issuperset(product(left_pair, right_pair)):
            counts.update(left_pair)
    degrees = Counter(left for left, _ in edges)
    edges_df = frame(
        either, [*edges, *edges, (None, 1), (77, None)], "left long, right long"
    )
    assert rows(motifs.butterflies(edges_df)) == [
        (v, degrees[v], counts[v]) for v in sorted(ids)
    ]


@pytest.mark.parametrize("min_size", [3, 5])
def test_maximal_cliques_allow_overlap_and_exclude_subsets(either, min_size):
    arcs = random_graph(seed=min_size, size=14, density=0.7)
    neighbors = brute_force.neighbors(arcs)
    expected = [
        list(members)
        for size in range(min_size, 15)
        for members in combinations(sorted(neighbors), size)
        if set.intersection(*(neighbors[v] | {v} for v in members)) == set(members)
    ]
    large_clique = list(range(100, 170))
    cliques_df = cliques.maximal_cliques(
        make_graph(either, arcs + clique(large_clique)), min_size
    )
    assert [members for (members,) in rows(cliques_df)] == sorted(
        [*expected, large_clique]
    )


def test_bron_kerbosch_splits_dense_neighborhood_search():
    neighbors = brute_force.neighbors(random_graph(seed=1, size=40, density=0.7))
    adjacency = [
        {"b": v, "tops": [w for w in neighbors[v] if w > v]} for v in sorted(neighbors)
    ]
    all_cliques = list(cliques._bron_kerbosch(adjacency, 4, share=0, shares=1))
    split_results = [
        list(cliques._bron_kerbosch(adjacency, 4, split, shares=5))
        for split in range(5)
    ]
    assert sorted(sum(split_results, [])) == sorted(all_cliques)
    assert max(map(len, split_results)) < len(all_cliques) / 2


def test_component_labels_on_long_paths(cluster):
    shuffled_ids = random.Random(4).sample(range(1000, 2000), 1000)
    edges = [
        *pairwise(range(600)),
        *pairwise(shuffled_ids),
        (5000, 5000),
        *[(-1, -2)] * 200,
    ]
    members = {}
    for node, label in rows(component_labels(frame(cluster, edges))):
        members.setdefault(label, []).append(node)
    assert sorted(members.values()) == sorted(
        map(sorted, brute_force.components(edges))
    )
    assert all(label in nodes for label, nodes in members.items())


def test_core_numbers_converge_on_long_path(spark):
    arcs = [*pairwise(range(3000)), *clique(range(2999, 3005))]
    cores = {
        vertex: core
        for vertex, _, core in rows(cohesion.core_numbers(make_graph(spark, arcs)))
    }
    assert cores == dict.fromkeys(range(2999), 1) | dict.fromkeys(range(2999, 3005), 5)


def test_core_numbers_propagate_single_decrements_when_level_exceeds_task_limit(spark):
    session = create_isolated_session(
        spark, {settings.TASK_ROWS: 300, settings.HOT_KEY_ROWS: 20}
    )
    ring = [(vertex, (vertex + 1) % 400) for vertex in range(400)]
    tail = pairwise([0, *range(500, 508)])
    arcs = [*ring, *tail, *((503, leaf) for leaf in range(600, 630)), *clique(range(5))]
    cores = {
        vertex: core
        for vertex, _, core in rows(cohesion.core_numbers(make_graph(session, arcs)))
    }
    assert cores == brute_force.peeling_levels(brute_force.edges(arcs))


@pytest.fixture
def passes(monkeypatch) -> list:
    """Record the arguments of each peeling pass run during the test."""
    calls, original_lower = [], peeling._lower
    monkeypatch.setattr(
        peeling, "_lower", lambda *args: calls.append(args) or original_lower(*args)
    )
    return calls


def test_core_numbers_peel_long_tail_of_partitioned_level_in_few_passes(spark, passes):
    session = create_isolated_session(spark, {settings.TASK_ROWS: 30_000})
    ring_size = 20_000
    tail_size = 2000
    arcs = [*pairwise(range(ring_size + tail_size)), (0, ring_size - 1)]
    cores = {
        vertex: core
        for vertex, _, core in rows(cohesion.core_numbers(make_graph(session, arcs)))
    }
    assert cores == dict.fromkeys(range(ring_size), 2) | dict.fromkeys(
        range(ring_size, ring_size + tail_size), 1
    )
    assert any(work.is_narrowed for work, _ in passes)
    assert len(passes) <= math.log2(tail_size)


@pytest.mark.parametrize("task_rows", [3_000_000, 80_000])
def test_k_truss_peels_cylinder_mesh_in_few_passes(spark, passes, task_rows):
    def make_mesh(
        first_id: int, num_rings: int, is_closed: bool
    ) -> list[tuple[int, int]]:
        """Return the edges of a triangulated cylinder, or a torus if ``is_closed``.

        Every edge is in two triangles, except on the boundaries of the cylinder.
        """
        return [
            (
                first_id + 5 * ring + pos,
                first_id + 5 * ((ring + ring_step) % num_rings) + (pos + pos_step) % 5,
            )
            for ring, pos in product(range(num_rings), range(5))
            for ring_step, pos_step in ((0, 1), (1, 0), (1, 1))
            if is_closed or ring + ring_step < num_rings
        ]

    session = create_isolated_session(spark, {settings.TASK_ROWS: task_rows})
    torus = make_mesh(0, 3000, True)
    truss_df = cohesion.k_truss(
        make_graph(session, torus + make_mesh(10**6, 500, False)), 4
    )
    assert rows(truss_df) == [(*edge, 2) for edge in sorted(brute_force.edges(torus))]
    assert len(passes) <= math.log2(500) + 2


@pytest.mark.parametrize("limit", [5, 2000])
def test_heaviest_triangles_match_brute_force_ranking(spark, limit):
    session = create_isolated_session(spark, {settings.TASK_ROWS: 100})
    rng = random.Random(7)
    weights = {edge: rng.randrange(1, 9) for edge in clique(range(25))}
    side_weights = {
        t: [weights[edge] for edge in clique(t)] for t in combinations(range(25), 3)
    }
    ranked = sorted(
        side_weights, key=lambda t: (-min(side_weights[t]), -sum(side_weights[t]), t)
    )[:limit]
    edges_df = frame(
        session,
        [(*e, w) for e, w in weights.items()],
        "src long, dst long, weight long",
    )
    assert rows(heaviest_triangles(Graph.from_edges(edges_df), limit)) == [
        (rank, *t, min(side_weights[t]), sum(side_weights[t]))
        for rank, t in enumerate(ranked, 1)
    ]


def test_trusses_match_brute_force_peeling(spark):
    arcs = random_graph(seed=1, size=22, density=0.5)
    levels = brute_force.peeling_levels(
        tuple(clique(t)) for t in brute_force.triangles(arcs)
    )
    expected = {edge: levels.get(edge, 0) + 2 for edge in brute_force.edges(arcs)}
    assert {
        (a, b): n for a, b, n in rows(cohesion.truss_numbers(make_graph(spark, arcs)))
    } == expected

    truss_triangles = brute_force.triangles(
        [edge for edge, k in expected.items() if k >= 5]
    )
    supports = Counter(
        edge for triangle in truss_triangles for edge in clique(triangle)
    )
    truss = rows(cohesion.k_truss(make_graph(spark, arcs), 5))
    assert {(a, b): n for a, b, n in truss} == supports != {}


def test_densest_subgraph_meets_approximation_guarantee(either):
    arcs = random_graph(seed=6, size=13, density=0.35) + clique(make_vertex_ids(5))
    triangles = brute_force.triangles(arcs)

    def get_induced_triangles(members):
        return [triangle for triangle in triangles if set(triangle) <= set(members)]

    subsets = (
        members
        for n in range(3, 14)
        for members in combinations(make_vertex_ids(13), n)
    )
    optimum = max(
        len(get_induced_triangles(members)) / len(members) for members in subsets
    )
    actual = dict(rows(cohesion.triangle_densest_subgraph(make_graph(either, arcs))))
    assert actual == Counter(
        v for triangle in get_induced_triangles(actual) for v in triangle
    )
    assert len(get_induced_triangles(actual)) / len(actual) >= optimum / 3.3


def test_suggestions_include_pair_with_only_hubs_in_common(either):
    hubs = range(100, 104)
    arcs = [
        (follower, hub)
        for hub in hubs
        for follower in (1, 2, *range(hub * 100, hub * 100 + 18))
    ]
    suggestions_df = suggestions.contact_suggestions(make_graph(either, arcs))
    hub_suggestions = [
        (hub, rank, other, 500_000, 2)
        for hub in hubs
        for rank, other in enumerate(sorted(set(hubs) - {hub}), 1)
    ]
    assert rows(suggestions_df) == [
        (1, 1, 2, 200_000, 4),
        (2, 1, 1, 200_000, 4),
        *hub_suggestions,
    ]


@pytest.mark.parametrize("distinct_lines", [1, 3, 1000])
def test_basket_graph_size_with_oversized_basket(cluster, distinct_lines):
    rng = random.Random(distinct_lines)
    lines = [(0, rng.randrange(distinct_lines), rng.randrange(30)) for _ in range(40)]
    lines += [
        (rng.randrange(1, 25), rng.randrange(4), rng.randrange(45)) for _ in range(80)
    ]
    arcs = [(x[2], y[2]) for x, y in clique(lines) if x[0] == y[0] and x[1] != y[1]]
    expected = (
        brute_force.degrees(arcs),
        brute_force.edges(arcs),
        brute_force.triangles(arcs),
    )
    size_df = baskets.basket_graph_size(
        frame(cluster, lines, "basket long, line long, item long")
    )
    assert rows(size_df) == [tuple(map(len, expected))]


@pytest.mark.parametrize("distinct_lines", [(3, 1000), (40, 40, 2)])
def test_overlapping_oversized_baskets_skip_edge_enumeration(
    spark, monkeypatch, distinct_lines
):
    rng = random.Random(0)
    enumerated = []
    original_links = baskets._links
    monkeypatch.setattr(
        baskets,
        "_links",
        lambda *args: enumerated.append(args[1]) or original_links(*args),
    )
    lines = [
        (rng.randrange(10, 300), rng.randrange(4), rng.randrange(700))
        for _ in range(1500)
    ]
    for basket, count in enumerate(distinct_lines):
        lines += [
            (basket, rng.randrange(count), rng.randrange(600)) for _ in range(330)
        ]
    arcs = [(x[2], y[2]) for x, y in clique(lines) if x[0] == y[0] and x[1] != y[1]]
    expected = (
        brute_force.degrees(arcs),
        brute_force.edges(arcs),
        brute_force.triangles(arcs),
    )
    session = create_isolated_session(spark, {settings.TASK_ROWS: 10_000})
    size_df = baskets.basket_graph_size(
        frame(session, lines, "basket long, line long, item long")
    )
    assert rows(size_df) == [tuple(map(len, expected))]
    assert enumerated[0].largest < 20


def test_temporal_cycles_with_events_skewed_to_one_arc(either):
    rng = random.Random(8)
    pairs = [tuple(rng.sample(range(4), 2)) for _ in range(80)] + [(0, 1)] * 40
    events = [
        (*pair, START_TIME + timedelta(minutes=15 * rng.randrange(14)))
        for pair in pairs
    ]
    expected = Counter(
        (x[0], y[0], z[0])
        for x, y, z in combinations(sorted(events, key=lambda event: event[2]), 3)
        if (x[1], y[1], z[1]) == (y[0], z[0], x[0])
        and x[2] < y[2] < z[2] <= x[2] + timedelta(hours=1)
    )
    arcs_df = frame(
        either, [*events, (1, 2, None)], "src long, dst long, sent timestamp"
    )
    assert rows(temporal_cycles(arcs_df, "sent")) == sorted(
        (*cycle, n) for cycle, n in expected.items()
    )


def test_assortativity_is_null_for_regular_graph(spark):
    assert rows(degree_assortativity(make_graph(spark, clique(range(4))))) == [
        (12, None)
    ]


def test_shards_are_balanced_and_preserve_communities(spark):
    rng = random.Random(9)
    ids = rng.sample(range(1, 10**6), 240)
    arcs = [
        pair for start in range(0, 240, 10) for pair in clique(ids[start : start + 10])
    ]
    arcs += [tuple(rng.sample(ids, 2)) for _ in range(200)] + [
        (0, vertex) for vertex in ids[::3]
    ]
    graph = make_graph(spark, arcs)
    triangles = brute_force.triangles(arcs)
    shards_df = partitioning.triangle_cut_partition(graph, shards=4)
    shard_by_vertex = dict(rows(shards_df))
    assert sorted(Counter(shard_by_vertex.values()).values()) == [60, 60, 60, 61]
    cut = [t for t in triangles if len({shard_by_vertex[vertex] for vertex in t}) > 1]
    assert len(cut) / len(triangles) < 0.15
    assert rows(partitioning.triangles_cut(graph, shards_df)) == [
        (
            v,
            shard_by_vertex[v],
            sum(v in t for t in triangles),
            sum(v in t for t in cut),
        )
        for v in shard_by_vertex
    ]


def test_triangle_spans_match_event_replay(either):
    crawl = make_dirty_arcs(size=14)
    events = make_dirty_events(count=900, size=8)
    timestamps = sorted({event.event_time for event in events} - {None})
    before, spans = set(), defaultdict(list)
    for timestamp in [None, *timestamps]:
        applied_events = [
            e
            for e in events
            if timestamp and e.event_time and e.event_time <= timestamp
        ]
        after = brute_force.triangles(
            brute_force.replay_edge_events(crawl, applied_events)
        )
        for triangle in after - before:
            spans[triangle].append([timestamp, None])
        for triangle in before - after:
            spans[triangle][-1][1] = timestamp
        before = after
    assert max(map(len, spans.values())) > 2
    history_df = save(
        lifetimes.edge_spans(frame(either, crawl), make_events_df(either, events))
    ).frame
    actual = [
        tuple(row.values())
        for row in lifetimes.triangle_spans(history_df).toArrow().to_pylist()
    ]
    assert sorted(actual) == [
        (*t, n, *s) for t in sorted(spans) for n, s in enumerate(spans[t], 1)
    ]
