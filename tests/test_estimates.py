"""Test that estimates stay within their error bounds and are independent of row order."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest

from tests import brute_force
from tests.samples import clique, frame, make_graph, make_dirty_arcs, rows
from wedgework.estimates import distances, null_model, sampling, sketches

# Add a second hub that overlaps half of the first hub's neighborhood, and a dense subgraph
# of high-degree vertices.
ARCS = make_dirty_arcs(size=1500) + [(2, neighbor) for neighbor in range(3, 1500, 2)]
ARCS += random.Random(1).sample(clique(range(5000, 5120)), 3500)
NEIGHBORS = brute_force.neighbors(ARCS)
TRIANGLES = brute_force.triangles(ARCS)
VERTEX_TRIANGLE_COUNTS = brute_force.vertex_triangles(ARCS)


@pytest.fixture(scope="module")
def crawl(spark):
    return make_graph(spark, ARCS)


def test_approx_triangle_count_is_within_error_bound(crawl):
    edge_count = len(brute_force.edges(ARCS))
    error = 0.02
    bound = 4 * error * len(TRIANGLES)
    estimates = set()
    for seed in range(3):
        [(edges, estimate)] = rows(
            sampling.approx_triangle_count(crawl, error=error, seed=seed)
        )
        assert edges == edge_count
        assert abs(estimate - len(TRIANGLES)) < bound
        estimates.add(estimate)
    assert len(estimates) == 3


def test_approx_triangle_count_is_zero_for_bipartite_graph(spark):
    arcs = [(left, right) for left in range(20) for right in range(20, 40)]
    assert rows(sampling.approx_triangle_count(make_graph(spark, arcs))) == [(400, 0.0)]


def test_approx_triangle_count_is_exact_for_single_triangle(spark):
    assert rows(
        sampling.approx_triangle_count(make_graph(spark, clique(range(3))))
    ) == [(3, 1.0)]


def test_local_clustering_is_within_tolerance_and_exact_for_low_degrees(crawl):
    estimates = rows(sampling.approx_local_clustering(crawl))
    assert {v: d for v, d, _ in estimates} == {
        v: len(n) for v, n in NEIGHBORS.items() if len(n) > 1
    }
    errors = np.array(
        [abs(e - VERTEX_TRIANGLE_COUNTS[v] / math.comb(d, 2)) for v, d, e in estimates]
    )
    is_sampled = np.array([degree > 17 for _, degree, _ in estimates])
    assert errors[~is_sampled].max() < 1e-12
    assert (
        np.mean(errors[is_sampled] < 0.1) >= 0.95 and errors[is_sampled].mean() < 0.05
    )


def test_clustering_by_degree_is_within_tolerance_in_every_band(crawl):
    bands = rows(sampling.approx_clustering_by_degree(crawl))
    assert sum(vertex_count for _, vertex_count, _, _ in bands) == sum(
        len(n) > 1 for n in NEIGHBORS.values()
    )
    for band, vertex_count, wedge_count, coefficient in bands:
        members = [
            vertex
            for vertex, adjacent in NEIGHBORS.items()
            if band <= len(adjacent) < 2 * band
        ]
        assert vertex_count == len(members)
        assert wedge_count == sum(
            math.comb(len(NEIGHBORS[vertex]), 2) for vertex in members
        )
        assert coefficient == pytest.approx(
            sum(VERTEX_TRIANGLE_COUNTS[vertex] for vertex in members) / wedge_count,
            abs=0.03,
        )


def test_sampled_triangles_are_valid_distinct_and_uniform(crawl):
    sample = rows(sampling.sample_triangles(crawl))
    assert len(set(sample)) == 1000 and set(sample) <= TRIANGLES
    vertex_counts = Counter(vertex for triangle in sample for vertex in triangle)
    assert (
        max(
            abs(vertex_counts[v] / 1000 - n / len(TRIANGLES))
            for v, n in VERTEX_TRIANGLE_COUNTS.items()
        )
        < 0.04
    )


@pytest.mark.parametrize(
    "estimate",
    [
        lambda graph: sampling.approx_triangle_count(graph, error=0.02),
        sampling.approx_local_clustering,
        sampling.approx_clustering_by_degree,
        sampling.sample_triangles,
        null_model.rewire,
        lambda graph: distances.degrees_of_separation(graph, sources=100),
    ],
)
def test_estimates_are_independent_of_row_order(spark, crawl, estimate):
    reordered_graph = make_graph(spark, random.Random(2).sample(ARCS, len(ARCS)))
    assert rows(estimate(reordered_graph)) == rows(estimate(crawl))


def test_merged_sketches_estimate_degrees_of_overlapping_crawls(spark):
    partial_sketches = (
        sketches.neighbor_sketches(frame(spark, arcs))
        for arcs in (ARCS[:6000], ARCS[3000:])
    )
    merged_df = sketches.merge_sketches(*partial_sketches)
    assert max(len(sketch) for _, sketch in rows(merged_df)) < 2200
    expected = brute_force.degrees(ARCS, loops=True)
    assert dict(rows(sketches.estimate_degrees(merged_df))) == pytest.approx(
        expected, rel=0.1
    )


def test_heavy_hubs_are_detected_when_cardinality_exceeds_sketch_capacity(spark):
    dst = "CASE WHEN id < 60000 THEN 1 WHEN id < 60400 THEN 2 WHEN id < 60599 THEN 3 ELSE -id END"
    arcs_df = spark.range(200_000).selectExpr("id + 10 AS src", f"{dst} AS dst")
    hubs = dict(rows(sketches.approx_heavy_hubs(arcs_df)))
    assert hubs == pytest.approx({1: 60_000, 2: 400}, abs=200)


def test_two_hop_reach_counts_paths_through_hubs(crawl):
    estimates = rows(sketches.approx_two_hop_reach(crawl))
    assert {vertex: degree for vertex, degree, _ in estimates} == brute_force.degrees(
        ARCS
    )
    for vertex, degree, estimate in estimates:
        reachable = NEIGHBORS[vertex].union(
            *(NEIGHBORS[other] for other in NEIGHBORS[vertex])
        )
        assert degree < estimate == pytest.approx(len(reachable), rel=0.15)


@pytest.mark.parametrize("lone_edges", [0, 20_000])
def test_distances_weight_connected_pairs_equally(spark, lone_edges):
    """Isolated edges, when added, account for most vertices but very few connected pairs."""
    pair_counts = Counter({1: 2 * lone_edges})
    for source in NEIGHBORS:
        visited, frontier, hops = {source}, {source}, 0
        while (
            frontier := set().union(*(NEIGHBORS[vertex] for vertex in frontier))
            - visited
        ):
            visited, hops = visited | frontier, hops + 1
            pair_counts[hops] += len(frontier)
    exact_cdf = (
        np.cumsum([pair_counts[hops] for hops in sorted(pair_counts)])
        / pair_counts.total()
    )
    arcs = ARCS + [(10**6 + 2 * n, 10**6 + 2 * n + 1) for n in range(lone_edges)]
    hops, estimated_cdf = zip(
        *rows(distances.degrees_of_separation(make_graph(spark, arcs), sources=1000))
    )
    assert hops == tuple(range(1, len(hops) + 1)) and estimated_cdf[-1] == 1
    assert estimated_cdf == pytest.approx(exact_cdf[: len(hops)], abs=0.03)


def test_distances_are_not_truncated_when_far_tail_is_zero(spark):
    """An 11-edge path is attached to a hub with 2,000 leaves, so few pairs are far apart."""
    num_leaves, path_length = 2000, 11
    arcs = [(0, -leaf) for leaf in range(1, num_leaves + 1)] + [
        (n, n + 1) for n in range(path_length)
    ]
    pair_counts = Counter({1: num_leaves, 2: math.comb(num_leaves, 2)})
    for hops in range(1, path_length + 1):
        pair_counts.update({hops: path_length + 1 - hops, hops + 1: num_leaves})
    exact_cdf = (
        np.cumsum([pair_counts[hops] for hops in sorted(pair_counts)])
        / pair_counts.total()
    )
    graph = make_graph(spark, arcs)
    assert rows(distances.degrees_of_separation(graph, far_tail=0)) == list(
        enumerate(exact_cdf, 1)
    )
    assert rows(distances.degrees_of_separation(graph, far_tail=0.01)) == [
        (1, exact_cdf[0]),
        (2, 1),
    ]


def test_rewiring_preserves_degrees_and_randomizes_edges(spark, crawl, tmp_path):
    null_model.compare_with_rewired(crawl, str(tmp_path / "out"))
    rewired_edges = rows(
        spark.read.parquet(str(tmp_path / "out" / null_model.EDGES_DIR))
    )
    degrees = Counter(
        vertex for a, b, count, _ in rewired_edges for vertex in (a, b) * count
    )
    assert degrees == brute_force.degrees(ARCS)
    neighbors = brute_force.neighbors(rewired_edges)
    assert all(
        n == (len(neighbors[a] & neighbors[b]) if a < b else 0)
        for a, b, _, n in rewired_edges
    )

    original_edges = brute_force.edges(ARCS)
    expected = sum(degrees[a] * degrees[b] for a, b in original_edges) / (
        degrees.total() - 1
    )
    retained_count = sum(
        count for a, b, count, _ in rewired_edges if (a, b) in original_edges
    )
    assert abs(retained_count - expected) <= 4 * math.sqrt(expected)
    totals = rows(spark.read.parquet(str(tmp_path / "out" / null_model.TOTALS_DIR)))
    assert totals == [(len(TRIANGLES), len(brute_force.triangles(rewired_edges)))]
