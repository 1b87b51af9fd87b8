"""Triangle counting and triangle-based graph analytics on Apache Spark."""

from wedgework.operators.degrees import degree_edges, degrees, with_degree
from wedgework.operators.edges import (
    canonicalize,
    dedup_edges,
    orient_by_degree,
    symmetrize,
)
from wedgework.operators.forward_index import ForwardIndex
from wedgework.operators.graph import Graph
from wedgework.operators.neighbors import neighbor_sets
from wedgework.operators.triangles import (
    count_by_stated_degrees,
    edge_triangles,
    list_triangles,
    triangle_count,
    vertex_triangles,
)
from wedgework.operators.wedges import (
    close_wedges,
    closed_wedges_per_edge,
    total_triangles,
    wedges,
)
from wedgework.sources.edge_text import (
    read_count,
    read_degree_edges,
    read_edges,
    write_count,
    write_degree_edges,
)

__all__ = [
    "ForwardIndex",
    "Graph",
    "canonicalize",
    "close_wedges",
    "closed_wedges_per_edge",
    "count_by_stated_degrees",
    "dedup_edges",
    "degree_edges",
    "degrees",
    "edge_triangles",
    "list_triangles",
    "neighbor_sets",
    "orient_by_degree",
    "read_count",
    "read_degree_edges",
    "read_edges",
    "symmetrize",
    "total_triangles",
    "triangle_count",
    "vertex_triangles",
    "wedges",
    "with_degree",
    "write_count",
    "write_degree_edges",
]
