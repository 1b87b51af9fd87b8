"""Brute-force reference implementations in pure Python for small graphs."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable

Arcs = Iterable[tuple]


def neighbors(arcs: Arcs, *, loops: bool = False) -> dict[int, set[int]]:
    adjacency = defaultdict(set)
    for src, dst, *_ in arcs:
        if src is not None and dst is not None and (loops or src != dst):
            adjacency[src].add(dst)
            adjacency[dst].add(src)
    return dict(adjacency)


def degrees(arcs: Arcs, *, loops: bool = False) -> dict[int, int]:
    return {
        vertex: len(adjacent)
        for vertex, adjacent in neighbors(arcs, loops=loops).items()
    }


def edges(arcs: Arcs) -> set[tuple[int, int]]:
    return {
        (a, b) for a, adjacent in neighbors(arcs).items() for b in adjacent if a < b
    }


def triangles(arcs: Arcs) -> set[tuple[int, int, int]]:
    adjacency = neighbors(arcs)
    return {
        (a, b, c) for a, b in edges(arcs) for c in adjacency[a] & adjacency[b] if b < c
    }


def vertex_triangles(arcs: Arcs) -> Counter:
    return Counter(vertex for triangle in triangles(arcs) for vertex in triangle)


def components(arcs: Arcs) -> set[frozenset[int]]:
    adjacency = neighbors(arcs, loops=True)
    result = set()
    while adjacency:
        component, frontier = set(), {next(iter(adjacency))}
        while frontier:
            component |= frontier
            frontier = (
                set().union(*(adjacency.pop(vertex) for vertex in frontier)) - component
            )
        result.add(frozenset(component))
    return result


def peeling_levels(groups: Iterable[tuple]) -> dict:
    """Compute core numbers by repeatedly removing the member that is in the fewest groups."""
    remaining, levels, level = set(groups), {}, 0
    while remaining:
        counts = Counter(member for group in remaining for member in group)
        min_member = min(counts, key=counts.get)
        level = max(level, counts[min_member])
        levels |= dict.fromkeys(counts, level)
        remaining = {group for group in remaining if min_member not in group}
    return levels


def replay_edge_events(
    crawl: Arcs, events: Iterable
) -> dict[tuple[int, int], int | None]:
    """Replay events in time order and map each remaining arc to its latest event id, or None."""
    state = {(src, dst): None for src, dst, *_ in crawl if None not in (src, dst)}
    valid_events = [
        event
        for event in events
        if None not in (event.src, event.dst, event.event_time)
    ]
    for event in sorted(
        valid_events, key=lambda event: (event.event_time, event.event_id)
    ):
        if event.op == "add":
            state[event.src, event.dst] = event.event_id
        elif event.op == "remove":
            state.pop((event.src, event.dst), None)
    return state
