"""Directed triangle counts and triad census."""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wedgework.functions.numbers import choose_two, total
from wedgework.functions.rows import pooled, explode_rows
from wedgework.operators.edges import drop_loops, merge_directions
from wedgework.operators.forward_index import ForwardIndex
from wedgework.operators.graph import Graph

DIRECTIONS = ["src_follows", "dst_follows"]

# Maps each closed Holland-Leinhardt triad class to the open class centered at each of its three
# vertices, obtained by removing the opposite edge.
_OPEN_TRIADS_BY_CLOSED_CLASS = {
    "030T": ("021D", "021C", "021U"),
    "030C": ("021C", "021C", "021C"),
    "120D": ("021D", "111D", "111D"),
    "120U": ("021U", "111U", "111U"),
    "120C": ("021C", "111D", "111U"),
    "210": ("111D", "111U", "201"),
    "300": ("201", "201", "201"),
}


def directed_graph(arcs: DataFrame) -> Graph:
    """Build a graph from raw arcs, dropping self-loops and adding direction flags to each edge."""
    return Graph.from_edges(merge_directions(drop_loops(arcs)).drop("arc_rows"))


def directed_degrees(graph: Graph) -> DataFrame:
    """Return ``(id, in_degree, out_degree, mutual_degree)`` for a :func:`directed_graph`."""
    return (
        graph.adjacency()
        .groupBy(F.col("src").alias("id"))
        .agg(
            F.count_if("dst_follows").alias("in_degree"),
            F.count_if("src_follows").alias("out_degree"),
            F.count_if(F.col("src_follows") & F.col("dst_follows")).alias(
                "mutual_degree"
            ),
        )
    )


def triad_census(graph: Graph) -> DataFrame:
    """Return ``(triad_class, triads)`` for the 13 connected classes of a :func:`directed_graph`.

    Open triads are not enumerated because their count is quadratic in a hub's degree. They are
    derived from vertex degrees by subtracting the wedges that belong to closed triads.
    """
    mutual = F.col("mutual_degree")
    incoming = F.col("in_degree") - mutual
    outgoing = F.col("out_degree") - mutual
    wedges_by_class = {
        "021D": choose_two(outgoing),
        "021U": choose_two(incoming),
        "021C": incoming * outgoing,
        "111D": mutual * incoming,
        "111U": mutual * outgoing,
        "201": choose_two(mutual),
    }
    wedge_counts = directed_degrees(graph).select(
        *(n.alias(name) for name, n in wedges_by_class.items())
    )
    closed_counts = (
        _triangle_arcs(graph)
        .select(_classify_closed_triad().alias("code"))
        .agg(
            *(
                F.count_if(F.col("code") == name).alias(name)
                for name in _OPEN_TRIADS_BY_CLOSED_CLASS
            )
        )
    )
    combined = pooled(wedge_counts, closed_counts)
    triad_counts = {name: F.col(name) for name in combined.columns}
    for closed_class, open_classes in _OPEN_TRIADS_BY_CLOSED_CLASS.items():
        for open_class in open_classes:
            triad_counts[open_class] -= F.col(closed_class)
    return combined.agg(*(total(name).alias(name) for name in combined.columns)).select(
        explode_rows(
            ["triad_class", "triads"],
            [(F.lit(name), n) for name, n in triad_counts.items()],
        )
    )


def directed_vertex_triangles(graph: Graph) -> DataFrame:
    """Return the :func:`directed_degrees` of each vertex v and its triangle counts by role.

    Counts are over ordered pairs (x, y). ``cycles`` counts v -> x -> y -> v. The other columns
    count transitive triangles in which v is the source (``as_source``), the intermediate vertex
    (``as_middle``) or the sink (``as_sink``).
    """
    role_patterns = {
        "cycles": ("vx", "xy", "yv"),
        "as_source": ("vx", "vy", "xy"),
        "as_middle": ("xv", "vy", "xy"),
        "as_sink": ("xv", "yv", "xy"),
    }

    def count_matches(vertex: str, pattern: tuple[str, ...]) -> Column:
        count = F.lit(0).cast("long")
        for other_vertices in permutations("abc".replace(vertex, "")):
            vertex_mapping = str.maketrans("vxy", vertex + "".join(other_vertices))
            count += F.least(*(arc.translate(vertex_mapping) for arc in pattern))
        return count

    vertex_rows = [
        (v, *(count_matches(v, pattern) for pattern in role_patterns.values()))
        for v in "abc"
    ]
    role_counts = _triangle_arcs(graph).select(
        explode_rows(["id", *role_patterns], vertex_rows)
    )
    combined = pooled(directed_degrees(graph), role_counts)
    return combined.groupBy("id").agg(
        *(total(name).alias(name) for name in combined.columns[1:])
    )


def _triangle_arcs(graph: Graph) -> DataFrame:
    """Return ``(a, b, c, ab, ba, ac, ca, bc, cb)`` per triangle, with a 0/1 flag for each arc."""
    arc_flags = []
    for edge in ("ab", "ac", "bc"):
        arc_flags.append(F.col(f"{edge}.src_follows").cast("int").alias(edge))
        arc_flags.append(F.col(f"{edge}.dst_follows").cast("int").alias(edge[::-1]))
    return (
        ForwardIndex.of(graph, DIRECTIONS).triangles().select("a", "b", "c", *arc_flags)
    )


def _classify_closed_triad() -> Column:
    def is_one_way(arc: str) -> Column:
        return F.col(arc) * (1 - F.col(arc[::-1]))

    mutual_pairs = sum(F.col(edge) * F.col(edge[::-1]) for edge in ("ab", "ac", "bc"))
    rotations = ("abc", "bca", "cab")
    has_source = (
        F.greatest(*(is_one_way(v + x) + is_one_way(v + y) for v, x, y in rotations))
        == 2
    )
    has_sink = (
        F.greatest(*(is_one_way(x + v) + is_one_way(y + v) for v, x, y in rotations))
        == 2
    )
    return (
        F.when(mutual_pairs == 3, "300")
        .when(mutual_pairs == 2, "210")
        .when(mutual_pairs == 0, F.when(has_source, "030T").otherwise("030C"))
        .when(has_source, "120D")
        .when(has_sink, "120U")
        .otherwise("120C")
    )
