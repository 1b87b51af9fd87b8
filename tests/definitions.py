"""Pure-Python reference implementations of the built-in queries, derived from their definitions.

Each function is named after its query, takes the rows of all tables, and yields the expected rows.
None shares formulas or optimizations with the library or its SQL.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from functools import cached_property
from itertools import combinations, permutations
from statistics import mean

from tests import brute_force


class Crawl:
    """The input tables and the graph built from ``follow_arcs``, excluding self-loops."""

    def __init__(self, tables: dict[str, list[tuple]]):
        self.tables = tables
        self.pairs = [row[:2] for row in tables["follow_arcs"] if None not in row[:2]]
        self.arcs = {(a, b) for a, b in self.pairs if a != b}
        self.linked = brute_force.neighbors(self.pairs)
        self.with_loops = brute_force.neighbors(self.pairs, loops=True)
        self.edges = brute_force.edges(self.pairs)
        self.triangles = brute_force.triangles(self.pairs)
        self.corners = brute_force.vertex_triangles(self.pairs)

    def degree(self, vertex: int) -> int:
        return len(self.linked[vertex])

    def rank(self, vertex: int) -> tuple[int, int]:
        return len(self.with_loops[vertex]), vertex

    def support(self, a: int, b: int) -> int:
        return len(self.linked[a] & self.linked[b])

    def clustering(self, vertex: int) -> float:
        return self.corners[vertex] / (math.comb(self.degree(vertex), 2) or 1)

    def inside(self, vertices: set[int]) -> tuple[int, int]:
        """Count the edges and triangles in the subgraph induced by ``vertices``."""
        return tuple(
            sum(map(vertices.issuperset, cliques))
            for cliques in (self.edges, self.triangles)
        )

    @cached_property
    def since(self) -> dict:
        dated_arcs = (
            row
            for row in self.tables["follow_arcs"]
            if None not in row and row[0] != row[1]
        )
        latest_first = sorted(dated_arcs, key=lambda row: row[2], reverse=True)
        return {tuple(sorted(row[:2])): row[2] for row in latest_first}

    @cached_property
    def triangle_times(self) -> list[list]:
        triangles = brute_force.triangles(self.since)
        return [
            sorted(self.since[edge] for edge in combinations(t, 2)) for t in triangles
        ]

    @cached_property
    def talk(self) -> Counter:
        handle_pairs = (
            row[1:3] for row in set(self.tables["mentions"]) if None not in row[1:3]
        )
        normalized = (
            frozenset(handle.strip(" ").lower() for handle in pair)
            for pair in handle_pairs
        )
        return Counter(pair for pair in normalized if len(pair) == 2 and "" not in pair)


def _numbers(line: str | None, count: int) -> list[int | None]:
    fields = (line or "").encode().split()[:count]
    values = [
        int(field) if re.fullmatch(rb"[+-]?\d+", field) else 2**63 for field in fields
    ]
    return [value if -(2**63) <= value < 2**63 else None for value in values]


def canonical_edges(graph: Crawl):
    for (a, b), count in Counter(tuple(sorted(pair)) for pair in graph.pairs).items():
        yield a, b, count, {(a, b), (b, a)} <= graph.arcs


def higher_neighbors(graph: Crawl):
    for v, neighbors in graph.linked.items():
        if higher := sorted(w for w in neighbors if graph.rank(w) > graph.rank(v)):
            yield v, len(higher), ",".join(map(str, higher))


def dense_vertex_ids(graph: Crawl):
    ranked = sorted(graph.with_loops, key=graph.rank)
    for a, b, *_ in canonical_edges(graph):
        yield a, b, ranked.index(a), ranked.index(b)


def edge_list_profile(graph: Crawl):
    n_rows = len(graph.tables["follow_arcs"])
    n_loops = sum(a == b for a, b in graph.pairs)
    yield (
        *(
            n_rows,
            n_rows - len(graph.pairs),
            n_loops,
            len(graph.pairs) - n_loops - len(graph.arcs),
            len(graph.arcs),
        ),
        sum({edge, edge[::-1]} <= graph.arcs for edge in graph.edges),
        len(graph.edges),
        len(graph.linked),
        sum(not -(2**31) <= v < 2**31 for v in graph.linked),
        len(graph.linked.keys() - {row[0] for row in graph.tables["accounts"]}),
    )


def orientation_cost(graph: Crawl):
    for name, rank in (("id", int), ("degree", graph.rank)):
        out_degrees = {
            v: sum(rank(w) > rank(v) for w in graph.linked[v])
            for v in sorted(graph.linked)
        }
        wedges = sum(math.comb(k, 2) for k in out_degrees.values())
        yield name, sum(out_degrees.values()), wedges, max(out_degrees.values()), max(
            out_degrees, key=out_degrees.get
        )


def supplied_degree_audit(graph: Crawl):
    lines = [_numbers(row[2], 4) for row in graph.tables["degree_lines"]]
    lines = [line for line in lines if len(line) == 4 and None not in line]
    pairs = {(u, v) for u, v, _, _ in lines}
    supplied_degrees = defaultdict(set)
    for u, v, du, dv in lines:
        supplied_degrees[u].add(du)
        supplied_degrees[v].add(dv)
    for vertex, degrees in supplied_degrees.items():
        n_unreciprocated = sum(
            vertex in pair and pair[::-1] not in pairs for pair in pairs
        )
        if n_unreciprocated or len(degrees) > 1:
            yield vertex, min(degrees), max(degrees), n_unreciprocated


def upload_triangle_counts(graph: Crawl):
    for upload in {row[1] for row in graph.tables["upload_lines"]}:
        lines = [
            _numbers(row[2], 2)
            for row in graph.tables["upload_lines"]
            if row[1] == upload
        ]
        arcs = [line for line in lines if len(line) == 2]
        if n_malformed := sum(None in arc for arc in arcs):
            yield upload, "failed", n_malformed, None, None
        else:
            yield upload, "ok", 0, len(brute_force.edges(arcs)), len(
                brute_force.triangles(arcs)
            )


def graph_summary(graph: Crawl):
    wedge_ends = [
        pair
        for neighbors in graph.linked.values()
        for pair in combinations(sorted(neighbors), 2)
    ]
    transitivity = mean(pair in graph.edges for pair in wedge_ends)
    avg_clustering = mean(map(graph.clustering, graph.linked))
    yield len(graph.linked), len(graph.edges), len(wedge_ends), len(
        graph.triangles
    ), transitivity, avg_clustering


def local_clustering(graph: Crawl):
    return (
        (v, graph.degree(v), graph.corners[v], graph.clustering(v))
        for v in graph.linked
    )


def clustering_by_degree(graph: Crawl):
    for degree in set(map(graph.degree, graph.linked)) - {1}:
        vertices = [v for v in graph.linked if graph.degree(v) == degree]
        counts = [graph.corners[v] for v in vertices]
        yield degree, len(vertices), counts.count(0), sum(counts), mean(
            map(graph.clustering, vertices)
        )


def top_triangle_accounts(graph: Crawl):
    handles = {row[0]: row[1] for row in graph.tables["accounts"]}
    for rank, v in enumerate(
        sorted(graph.corners, key=lambda v: (-graph.corners[v], v))[:100], 1
    ):
        yield rank, v, handles.get(v), graph.corners[v], graph.corners[v] / len(
            graph.triangles
        )


def triangles_by_language(graph: Crawl):
    lang_by_account = {
        row[0]: row[2] for row in graph.tables["accounts"] if row[2] is not None
    }
    counts = Counter(
        tuple(sorted(lang_by_account.get(v, "unknown") for v in t))
        for t in graph.triangles
    )
    return ((*langs, count) for langs, count in counts.items())


def flagged_ego_networks(graph: Crawl):
    for ego in {
        v for v, is_spam in graph.tables["spam_labels"] if is_spam
    } & graph.linked.keys():
        for edge in filter((graph.linked[ego] | {ego}).issuperset, graph.edges):
            yield ego, *edge, ego in edge


def edge_support(graph: Crawl):
    for a, b in graph.edges:
        neighbor_union = (graph.linked[a] | graph.linked[b]) - {a, b}
        yield a, b, graph.support(a, b), graph.support(a, b) / (
            len(neighbor_union) or 1
        )


def structural_holes(graph: Crawl):
    for v, neighbors in graph.linked.items():
        d = len(neighbors)
        indirect = (
            sum(1 / graph.degree(q) for q in neighbors & graph.linked[j])
            for j in neighbors
        )
        yield v, d, d - 2 * graph.corners[v] / d, sum(
            ((1 + s) / d) ** 2 for s in indirect
        )


def triangle_backbone(graph: Crawl):
    edge_votes = Counter()
    for v, neighbors in graph.linked.items():
        top_neighbors = sorted(neighbors, key=lambda w: (-graph.support(v, w), w))[
            : math.ceil(len(neighbors) ** 0.5)
        ]
        edge_votes.update(tuple(sorted((v, w))) for w in top_neighbors)
    return ((*edge, graph.support(*edge), count) for edge, count in edge_votes.items())


def degree_distribution(graph: Crawl):
    neighbor_sets = list(graph.with_loops.values())
    for degree, count in Counter(map(len, neighbor_sets)).items():
        neighbor_degrees = [
            len(graph.with_loops[w])
            for adj in neighbor_sets
            if len(adj) == degree
            for w in adj
        ]
        yield degree, count, mean(len(adj) >= degree for adj in neighbor_sets), mean(
            neighbor_degrees
        )


def rich_club(graph: Crawl):
    for threshold in (2**n for n in range(12)):
        if len(club := {v for v in graph.linked if graph.degree(v) > threshold}) >= 2:
            yield threshold, len(club), *graph.inside(club), graph.inside(club)[
                0
            ] / math.comb(len(club), 2)


def hub_removal_impact(graph: Crawl):
    ranked = sorted(graph.linked, key=lambda v: (-graph.degree(v), v))
    return (
        (n_removed, *graph.inside(set(ranked[n_removed:])))
        for n_removed in (0, 1, 10, 100, 1000)
    )


def degree_power_law_fit(graph: Crawl):
    degrees = list(map(len, graph.with_loops.values()))
    for cutoff in set(degrees):
        if len(tail := [d for d in degrees if d >= cutoff]) >= 50:
            alpha = 1 + len(tail) / sum(math.log(d / (cutoff - 0.5)) for d in tail)
            fitted_ccdf = {d: ((d - 0.5) / (cutoff - 0.5)) ** (1 - alpha) for d in tail}
            deviations = (
                abs(mean(other >= d for other in tail) - fitted_ccdf[d]) for d in tail
            )
            yield cutoff, len(tail), alpha, max(deviations)


# The arcs among a, b and c in each class of connected triads.
TRIADS = {
    "021D": "ba bc",
    "021U": "ab cb",
    "021C": "ab bc",
    "111D": "ab ba cb",
    "111U": "ab ba bc",
    "201": "ab ba bc cb",
    "030T": "ab bc ac",
    "030C": "ab bc ca",
    "120D": "ba bc ac ca",
    "120U": "ab cb ac ca",
    "120C": "ab bc ac ca",
    "210": "ab bc cb ac ca",
    "300": "ab ba bc cb ac ca",
}


def directed_triad_census(graph: Crawl):
    def get_arc_patterns(triad: tuple) -> set[frozenset]:
        labelings = (dict(zip("abc", order)) for order in permutations(triad))
        return {
            frozenset(
                x + y
                for x, y in permutations("abc", 2)
                if (labeling[x], labeling[y]) in graph.arcs
            )
            for labeling in labelings
        }

    counts = Counter(
        pattern
        for triad in combinations(graph.linked, 3)
        for pattern in get_arc_patterns(triad)
    )
    return ((name, counts[frozenset(arcs.split())]) for name, arcs in TRIADS.items())


def directed_vertex_triangles(graph: Crawl):
    for v in graph.linked:
        followers = {a for a, b in graph.arcs if b == v}
        followees = {b for a, b in graph.arcs if a == v}
        roles = (
            (followees, followers),
            (followees, followees),
            (followers, followees),
            (followers, followers),
        )
        counts = (
            sum(a in sources and b in targets for a, b in graph.arcs)
            for sources, targets in roles
        )
        yield v, len(followers), len(followees), len(followers & followees), *counts


def named_graph_triangles(graph: Crawl):
    yield len(brute_force.neighbors(graph.talk)), len(graph.talk), len(
        brute_force.triangles(graph.talk)
    )


def weighted_clustering(graph: Crawl):
    for v, neighbors in brute_force.neighbors(graph.talk).items():
        weights = {w: graph.talk[frozenset((v, w))] for w in neighbors}
        closed_wedges = [
            pair for pair in combinations(neighbors, 2) if frozenset(pair) in graph.talk
        ]
        strength = sum(weights.values())
        closed_weight = sum(weights[a] + weights[b] for a, b in closed_wedges)
        yield v, len(neighbors), strength, len(closed_wedges), closed_weight / (
            strength * (len(neighbors) - 1) or 1
        )


def triangle_growth(graph: Crawl):
    creation_times = graph.since.values(), [times[2] for times in graph.triangle_times]
    months = [
        [time.date().replace(day=1) for time in times] for times in creation_times
    ]
    for month in set(months[0]):
        running_totals = (sum(other <= month for other in series) for series in months)
        yield month, *(series.count(month) for series in months), *running_totals


def closure_delays(graph: Crawl):
    delays = [(third - second).days for _, second, third in graph.triangle_times]
    return (
        (days, n, mean(d <= days for d in delays))
        for days, n in Counter(delays).items()
    )


def connected_components(graph: Crawl):
    for component in brute_force.components(graph.edges):
        yield from (
            (v, min(component), len(component), graph.inside(component)[1])
            for v in component
        )


def triangle_communities(graph: Crawl):
    adjacent_edges = [
        pair for t in graph.triangles for pair in combinations(combinations(t, 2), 2)
    ]
    for edges in brute_force.components(adjacent_edges):
        yield from ((*edge, *min(edges), len(edges)) for edge in edges)


def structural_clusters(graph: Crawl):
    def are_similar(a: int, b: int) -> bool:
        return 4 * (graph.support(a, b) + 2) ** 2 >= (graph.degree(a) + 1) * (
            graph.degree(b) + 1
        )

    similar = {
        v: {w for w in graph.linked[v] if are_similar(v, w)} for v in graph.linked
    }
    cores = {v for v in similar if len(similar[v]) >= 3}
    components = brute_force.components(
        [(v, w) for v in cores for w in similar[v] & cores | {v}]
    )
    cluster_ids = {v: min(component) for component in components for v in component}
    borders = {v for v in similar.keys() - cores if similar[v] & cores}
    cluster_ids |= {v: min(cluster_ids[w] for w in similar[v] & cores) for v in borders}
    for v, neighbors in graph.linked.items():
        if v in cluster_ids:
            yield v, "core" if v in cores else "border", cluster_ids[v]
        else:
            neighbor_clusters = {cluster_ids[w] for w in neighbors if w in cluster_ids}
            yield v, "bridge" if len(neighbor_clusters) > 1 else "outlier", None


def ego_circles(graph: Crawl):
    for v, neighbors in graph.linked.items():
        neighbor_edges = [
            *filter(neighbors.issuperset, graph.edges),
            *zip(neighbors, neighbors),
        ]
        circles = brute_force.components(neighbor_edges)
        yield v, len(neighbors), len(circles), max(map(len, circles))


def triangle_pagerank(graph: Crawl):
    scores = dict.fromkeys(graph.corners, 1 / len(graph.corners))
    for _ in range(20):
        contributions = defaultdict(float)
        for v, score in scores.items():
            weights = {w: graph.support(v, w) for w in graph.linked[v]}
            for w, weight in weights.items():
                contributions[w] += score * weight / sum(weights.values())
        scores = {v: 0.15 / len(scores) + 0.85 * contributions[v] for v in scores}
    return scores.items()


def triangle_label_propagation(graph: Crawl):
    labels = {v: v for v in graph.linked}
    for _ in range(10):
        votes = {v: Counter() for v in graph.linked}
        for v, neighbors in graph.linked.items():
            for w in neighbors:
                votes[v][labels[w]] += 1 + graph.support(v, w)
        labels = {v: max(sorted(counts), key=counts.get) for v, counts in votes.items()}
    return (
        (v, label, list(labels.values()).count(label)) for v, label in labels.items()
    )
